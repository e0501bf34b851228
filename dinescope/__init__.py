"""Restaurant listing analytics on Spark: cleaning, a star schema, reports and clustering."""

__version__ = "0.1.0"
