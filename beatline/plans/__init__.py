"""Reports and jobs.

Each module holds ``DataFrame -> DataFrame`` report functions and, for each,
a ``*_job(spark, base_dir)`` entry point that reads the tables of a data
folder (``<base_dir>/<table>.parquet``) and returns the lazy result.
"""
