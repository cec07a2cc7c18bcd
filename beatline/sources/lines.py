"""Raw export text lines: header removal, quote-aware splitting, field counts.

All of it runs as native expressions (``from_csv``, regular expressions), so
lines never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions._col import as_col
from beatline.sources.layouts import EXPORT_COLUMNS, EXPORT_TEXT_DDL

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Text between two quotes; a field with doubled quotes inside is several of them.
QUOTED_FIELD = r'"[^"]*"'


def header_texts(lines: DataFrame) -> DataFrame:
    """Distinct header texts: the value at line 1 of every file (one column ``value``)."""
    return lines.where(F.col("line_no") == 1).select("value").distinct()


def drop_header_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Remove every line equal to a header text.

    The header texts, one per export format, are sent to the lines as a single
    row, so the lines are never shuffled.
    """
    known = header_row(header_texts(lines) if headers is None else headers)
    is_header = F.coalesce(F.array_contains("__headers", F.col("value")), F.lit(False))
    return lines.crossJoin(known).where(~is_header).drop("__headers")


def header_row(headers: DataFrame) -> DataFrame:
    """All header texts as one row with an array, empty if there are none."""
    return headers.agg(F.collect_set("value").alias("__headers"))


def first_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Distinct first lines of text files (one column ``value``), as ``header_texts`` gives for numbered lines."""
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("nth"))
    return lines.where("start = 0").groupBy("file").agg(F.min_by("value", "nth").alias("value")).select("value").distinct()


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Split export lines into the 28 text fields of the export layout.

    Quoted fields may hold commas; a doubled quote is one quote; empty fields
    and fields missing from short lines are NULL; extra fields are ignored.
    """
    parsed = F.from_csv(F.col("value"), EXPORT_TEXT_DDL, CSV_OPTIONS).alias("f")
    out = lines.select(*keep, parsed)
    return out.select(*keep, *[F.nullif(F.col(f"f.{c}"), F.lit("")).alias(c) for c in EXPORT_COLUMNS])


def count_fields(value) -> Column:
    """Number of comma-separated fields of a line, quoted commas not counted."""
    unquoted = F.regexp_replace(as_col(value), QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))
