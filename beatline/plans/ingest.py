"""Ingest jobs: typed incident table, row count, year-partitioned table, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.plans._duckdb import ALL_INCIDENTS, date_sql, int_sql
from beatline.plans._inputs import all_incidents, table
from beatline.plans.places import clean_geocode_lookup
from beatline.sources.lines import drop_header_lines, parse_lines
from beatline.sources.readers import typed_incidents
from beatline.workspace import fresh_dir


def ingest_incidents(exports: DataFrame) -> DataFrame:
    """One typed row per export row; nothing filtered or de-duplicated."""
    return typed_incidents(exports)


def incident_row_count(exports: DataFrame) -> DataFrame:
    """One row: every export row counted, repeats and malformed rows included."""
    return exports.agg(F.count(F.lit(1)).alias("row_count"))


def ingest_with_report(exports: DataFrame, path: str) -> DataFrame:
    """Write the typed incident table to ``path``/table and its row count and schema to ``path``/report."""
    spark = exports.sparkSession
    ingest_incidents(exports).write.mode("errorifexists").parquet(f"{path}/table")
    ingest_report(spark, f"{path}/table").write.mode("errorifexists").json(f"{path}/report")
    return spark.read.parquet(f"{path}/table")


def ingest_report(spark: SparkSession, path: str) -> DataFrame:
    """Row count and schema of a written typed incident table, as one row."""
    written = spark.read.parquet(path)
    return written.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "schema", F.lit(written.schema.simpleString()))


def with_occurrence_year(exports: DataFrame) -> DataFrame:
    typed = ingest_incidents(exports)
    return typed.withColumn("year", F.year("occurred_on"))


def write_incidents_by_year(exports: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write the typed incidents partitioned by occurrence year.

    Rows are range-partitioned on (year, occurrence day, id) before writing: each
    task holds one contiguous slice of the calendar, so it writes into one or
    two year folders, and a year with very many rows is split over many tasks
    instead of landing in one. NULL years land in Spark's default NULL folder.
    """
    rows = with_occurrence_year(exports)
    keys = [F.col("year").asc_nulls_first(), F.col("occurred_on").asc_nulls_first(), F.col("incident_id")]
    ranged = rows.repartitionByRange(tasks, *keys) if tasks else rows.repartitionByRange(*keys)
    ranged.write.mode("errorifexists").partitionBy("year").parquet(path)


def read_incidents_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read a year-partitioned incident folder; filters on ``year`` prune folders."""
    return spark.read.parquet(path).select(
        "incident_id", "reported_on", "occurred_on", "time_hhmm", "area_id", "victim_age",
        "descent_code", "premise", "weapon_code", "lat", "lon", F.col("year").cast("int"))


def write_geocode_lookup(geocodes: DataFrame, path: str) -> None:
    clean_geocode_lookup(geocodes).write.mode("errorifexists").parquet(path)


def parse_incident_lines(lines: DataFrame) -> DataFrame:
    """One row of 28 text fields per data line of raw exports, header lines dropped."""
    return parse_lines(drop_header_lines(lines), keep=("line_id",))


# ---- job entry points -----------------------------------------------------

def ingest_incidents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the typed incident table and a report on it under the shared checkpoint folder; returns the table."""
    return ingest_with_report(all_incidents(spark, base_dir), fresh_dir(spark, "typed_incidents"))


def incident_row_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return incident_row_count(all_incidents(spark, base_dir))


def write_incidents_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the partitioned folder under the shared checkpoint folder and reads it back."""
    path = fresh_dir(spark, "incidents_by_year")
    write_incidents_by_year(all_incidents(spark, base_dir), path)
    return read_incidents_by_year(spark, path)


def clean_geocode_lookup_written_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = fresh_dir(spark, "geocode_lookup")
    write_geocode_lookup(table(spark, base_dir, "geocodes"), path)
    return spark.read.parquet(path)


def parse_incident_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_incident_lines(table(spark, base_dir, "incident_lines"))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

INGEST_INCIDENTS_SQL = f"""
SELECT dr_no AS incident_id, {date_sql('date_rptd')} AS reported_on, {date_sql('date_occ')} AS occurred_on,
       {int_sql('time_occ')} AS time_hhmm, area AS area_id, {int_sql('vict_age')} AS victim_age,
       vict_descent AS descent_code, premis_desc AS premise, weapon_used_cd AS weapon_code, lat, lon
FROM {ALL_INCIDENTS}
"""

INCIDENTS_BY_YEAR_SQL = f"SELECT *, CAST(year(occurred_on) AS INTEGER) AS year FROM ({INGEST_INCIDENTS_SQL})"
