"""Batch jobs. Each takes a SparkSession and the data directory, and returns its result as a DataFrame.

Jobs that write output take a `target` directory. If it is omitted, they write to a new directory under
`spark.checkpoint.dir`.
"""
