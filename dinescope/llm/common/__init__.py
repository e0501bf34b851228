"""Spark steps shared by the corpus operators."""
