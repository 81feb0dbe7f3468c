"""Batch jobs. Each is a function that takes a SparkSession and a source and returns a DataFrame.

Jobs that write data also take an output directory, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
