"""Batch jobs. Each takes a SparkSession and an input path, and returns a DataFrame.

Jobs that write tables use their `output` directory. If none is given, they create a new one
under `spark.checkpoint.dir`.
"""
