"""Streaming ingest and counting.

Progress lives in each query's checkpoint folder, so a stopped query resumes
where it left off:

* ingest appends typed rows through the file sink, whose commit log makes
  every micro-batch land exactly once, even when a batch is replayed;
* counting queries keep their running counts in the state store; every
  micro-batch appends the groups it changed, tagged with its batch id, to the
  result folder (nothing is ever overwritten or deleted). The current counts
  are each group's row from its latest batch (``read_latest_counts``); a batch
  replayed after a failure appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatline.functions import is_firearm, parse_date, parse_int, part_of_day
from beatline.sources.layouts import EXPORT_SCHEMA, EXPORT_TEXT_DDL, LINE_SCHEMA
from beatline.sources.lines import drop_header_lines, parse_lines
from beatline.sources.readers import CSV_READ_OPTIONS, type_export_text, typed_incidents

STREET = "STREET"


def _file_stream(spark: SparkSession, schema, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_pattern(folder))


def as_pattern(path: str) -> str:
    """A pattern that matches ``path`` alone.

    Spark takes a plain path for a folder that tables are partitioned under, which a single file can't be.
    """
    path = path.rstrip("/")
    return path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def export_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files (Parquet, export layout) arriving in ``folder``, which may be a pattern for several."""
    return _file_stream(spark, EXPORT_SCHEMA, folder, max_files_per_trigger)


def export_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV export files (with a header line) arriving in ``folder``, typed into the export layout."""
    reader = spark.readStream.schema(EXPORT_TEXT_DDL).options(**CSV_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return type_export_text(reader.csv(folder))


def lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export text lines (line_id, file_name, line_no, value) arriving as Parquet files in ``folder``."""
    return _file_stream(spark, LINE_SCHEMA, folder, max_files_per_trigger)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def ingest_stream(exports: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append the typed rows of arriving exports to a Parquet table, exactly once."""
    typed = typed_incidents(exports)
    writer = typed.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now).start(table_path)


def _append_versions(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def read_latest_counts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current counts from an append-only counts folder: each group's latest version."""
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def firearm_counts_stream(exports: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running incident and firearm counts per (area, occurrence year); late rows always count."""
    rows = (exports.where(F.col("area").isNotNull())
                   .withColumn("year", F.year(parse_date("date_occ")))
                   .where(F.col("year").isNotNull()))
    counts = rows.groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(is_firearm("weapon_used_cd")).alias("firearm_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_versions(table_path))
    return _start(writer, checkpoint, available_now).start()


FIREARM_COUNT_KEYS = ["area", "year"]
DAY_PART_KEYS = ["part_of_day"]


def street_day_parts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Street lines per part of day, header lines removed (works on streams and tables)."""
    data = drop_header_lines(lines.where(F.col("line_no") != 1), headers)
    fields = parse_lines(data, keep=())
    t = parse_int("time_occ")
    return (fields.where((F.col("premis_desc") == STREET) & t.isNotNull())
                  .select(part_of_day(t).alias("part_of_day"))
                  .groupBy("part_of_day").agg(F.count(F.lit(1)).alias("incident_count")))


def day_parts_counts_stream(lines: DataFrame, headers: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Running street-incident counts per part of day from arriving export lines.

    ``headers`` is a static table of header texts (one column ``value``); a
    line equal to one of them, or a line numbered 1, is a header.
    """
    counts = street_day_parts(lines, headers)
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_versions(table_path))
    return _start(writer, checkpoint, available_now).start()


def monthly_counts_stream(exports: DataFrame, table_path: str, checkpoint: str, lateness: str = "62 days",
                          available_now: bool = True) -> StreamingQuery:
    """Final incident counts per occurrence month, emitted once the month is closed.

    The event time is the first day of the occurrence month. A month closes
    when the watermark (latest month seen minus ``lateness``) passes it; rows
    for a closed month arrive too late and are dropped. Months still open when
    the input ends stay in state until later data closes them.
    """
    month_start = F.date_trunc("month", parse_date("date_occ").cast("timestamp"))
    rows = exports.select(month_start.alias("month_start")).where(F.col("month_start").isNotNull())
    counts = (rows.withWatermark("month_start", lateness)
                  .groupBy("month_start").agg(F.count(F.lit(1)).alias("incident_count"))
                  .select(F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                          "incident_count"))
    writer = counts.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now).start(table_path)
