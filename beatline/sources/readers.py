"""Readers for incident exports and lookup tables.

Every reader declares its schema (nothing is inferred) and stays lazy, so
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import parse_date, parse_int
from beatline.sources.layouts import (
    ARREST_SCHEMA,
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    EXPORT_TEXT_DDL,
    GEOCODE_SCHEMA,
    INCOME_SCHEMA,
    LINE_SCHEMA,
    STATION_SCHEMA,
)

TABLE_SCHEMAS = {
    "incidents_2010s": EXPORT_SCHEMA,
    "incidents_2020s": EXPORT_SCHEMA,
    "geocodes": GEOCODE_SCHEMA,
    "incomes": INCOME_SCHEMA,
    "stations": STATION_SCHEMA,
    "arrests": ARREST_SCHEMA,
    "incident_lines": LINE_SCHEMA,
}

# CSV exports: header line, quoted fields with doubled quotes, text kept exactly
# (no trimming), short lines padded with NULLs.
CSV_READ_OPTIONS = {"header": True, "mode": "PERMISSIVE", "quote": '"', "escape": '"',
                    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

OLDER_EXPORT = "incidents_2010s"
NEWER_EXPORT = "incidents_2020s"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def union_by_position(*frames: DataFrame) -> DataFrame:
    """Append exports by column position, keeping every row (UNION ALL).

    Exports share one layout; a frame whose column names differ from the first
    one's is rejected instead of being silently shifted.
    """
    first, *rest = frames
    for other in rest:
        if other.columns != first.columns:
            raise ValueError(f"export layouts differ: {first.columns} vs {other.columns}")
    out = first
    for other in rest:
        out = out.union(other)
    return out


def read_exports(spark: SparkSession, base_dir: str,
                 names: Sequence[str] = (OLDER_EXPORT, NEWER_EXPORT)) -> DataFrame:
    """All rows of the given export tables, in the export layout, repeats kept."""
    return union_by_position(*(read_table(spark, base_dir, n) for n in names))


def read_export_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """CSV export files (with a header line) into the export layout.

    Fields are bound by position; a quoted field may hold commas and doubled
    quotes; empty fields are NULL; unparsable numbers are NULL. A large file is
    split over many tasks, which needs each record on a line of its own. With
    ``multi_line``, fields may also hold line breaks, and each file is one task.
    """
    text = spark.read.schema(EXPORT_TEXT_DDL).options(**CSV_READ_OPTIONS, multiLine=multi_line).csv(paths)
    return type_export_text(text)


def read_csv_header(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """CSV files with columns named from the header line, every field as text.

    All files must have the same header; another one is an error.
    """
    return spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line, enforceSchema=False).csv(paths)


def read_exports_by_header(spark: SparkSession, paths: Sequence[str], multi_line: bool = False) -> DataFrame:
    """CSV exports of different layouts into the export layout, each column found by its header name.

    Each path (a file, folder or pattern) has a layout of its own. Names match
    whatever their case and order; further columns are left out and missing ones are NULL.
    """
    def in_order(text: DataFrame) -> DataFrame:
        names = {c.lower(): c for c in text.columns}
        return text.select(*((F.col(f"`{names[c]}`") if c in names else F.lit(None).cast("string")).alias(c)
                             for c in EXPORT_COLUMNS))

    return type_export_text(union_by_position(*(in_order(read_csv_header(spark, p, multi_line)) for p in paths)))


def read_csv_prefix(spark: SparkSession, paths: str | Sequence[str], count: int, multi_line: bool = False) -> DataFrame:
    """Only the first ``count`` fields of each export line (text), bound by position.

    Lines with more fields are cut; the header line is skipped.
    """
    ddl = ", ".join(f"{n} string" for n in EXPORT_COLUMNS[:count])
    return spark.read.schema(ddl).options(**CSV_READ_OPTIONS, multiLine=multi_line).csv(paths)


def type_export_text(text: DataFrame) -> DataFrame:
    """28 text fields into the export layout: integers and doubles parsed, empty text NULL."""
    return text.select(*[
        (parse_int(c).alias(c) if EXPORT_SCHEMA[c].dataType.typeName() == "integer"
         else F.col(c).try_cast("double").alias(c) if EXPORT_SCHEMA[c].dataType.typeName() == "double"
         else F.nullif(F.col(c), F.lit("")).alias(c))
        for c in EXPORT_COLUMNS
    ])


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text files as one row per line, in a single ``value`` column."""
    return spark.read.text(paths)


def typed_incidents(exports: DataFrame) -> DataFrame:
    """The typed incident table: parsed dates and integers, codes unchanged."""
    return exports.select(
        F.col("dr_no").alias("incident_id"),
        parse_date("date_rptd").alias("reported_on"),
        parse_date("date_occ").alias("occurred_on"),
        parse_int("time_occ").alias("time_hhmm"),
        F.col("area").cast("int").alias("area_id"),
        parse_int("vict_age").alias("victim_age"),
        F.col("vict_descent").alias("descent_code"),
        F.col("premis_desc").alias("premise"),
        F.col("weapon_used_cd").alias("weapon_code"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    )
