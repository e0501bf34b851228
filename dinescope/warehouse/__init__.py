"""Create, load, validate and repair the star schema."""
