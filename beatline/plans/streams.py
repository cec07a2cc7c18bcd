"""Job entry points for the streaming jobs: run over a data folder until all input is processed.

A job called again with the same ``work_dir`` resumes where it stopped; without
one it starts anew in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.sources.lines import header_texts
from beatline.sources.readers import read_table, table_path
from beatline.streaming import (
    day_parts_counts_stream, export_stream, firearm_counts_stream, ingest_stream, lines_stream,
    monthly_counts_stream,
    read_latest_counts,
)
from beatline.streaming.jobs import DAY_PART_KEYS, FIREARM_COUNT_KEYS
from beatline.workspace import fresh_dir

# The incident exports inside a data folder, each a file or a folder of part files.
EXPORTS = "incidents_20[0-9][0-9]s.parquet"


def _exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_stream(spark, f"{base_dir.rstrip('/')}/{EXPORTS}")


def incremental_ingest_exports_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    out = work_dir or fresh_dir(spark, "incremental_ingest")
    q = ingest_stream(_exports(spark, base_dir),
                      f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_firearm_counts_by_area_year_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    out = work_dir or fresh_dir(spark, "firearm_counts")
    q = firearm_counts_stream(_exports(spark, base_dir),
                              f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return read_latest_counts(spark, f"{out}/table", FIREARM_COUNT_KEYS)


def stream_day_parts_from_lines_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    out = work_dir or fresh_dir(spark, "day_parts_stream")
    # Written once, so that micro-batches do not look for headers in the whole table again.
    known = fresh_dir(spark, "header_texts")
    header_texts(read_table(spark, base_dir, "incident_lines")).write.parquet(known)
    headers = spark.read.parquet(known)
    q = day_parts_counts_stream(lines_stream(spark, table_path(base_dir, "incident_lines")), headers,
                                f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return read_latest_counts(spark, f"{out}/table", DAY_PART_KEYS)


def stream_monthly_counts_with_watermark_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    out = work_dir or fresh_dir(spark, "monthly_watermark")
    q = monthly_counts_stream(_exports(spark, base_dir),
                              f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")
