"""beatline: Spark-native analytics over dated, geolocated incident records.

The package is organised by layer:

- ``beatline.functions``: ``Column -> Column`` building blocks (strict parsing,
  code labels, great-circle distance).
- ``beatline.sources``: export layouts, readers for Parquet/CSV exports and raw
  export text lines.
- ``beatline.operators``: reusable DataFrame operators (ranking, hinted joins,
  nearest-site search, trailing sums, k-means).
- ``beatline.plans``: the reports and jobs, each a ``DataFrame -> DataFrame``
  function plus a ``*_job(spark, base_dir)`` entry point that reads the tables.
- ``beatline.streaming``: Structured Streaming versions of the ingest and
  counting jobs.
"""

__version__ = "0.1.0"
