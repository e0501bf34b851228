"""Processing of scraped listings before they are loaded into the warehouse."""
