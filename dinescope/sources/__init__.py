"""Readers and writers: Parquet tables, CSV files, databases and the shared scratch folder."""
