"""Spark jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
