"""Statistical models of neighbourhoods and listings."""
