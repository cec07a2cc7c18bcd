"""Streaming jobs: after stops and restarts, the result equals the batch job."""

import os

from pyspark.sql import functions as F

from beatline.plans.dayparts import day_parts_from_lines
from beatline.sources.readers import typed_incidents
from beatline.streaming import (
    day_parts_counts_stream, export_stream, firearm_counts_stream, ingest_stream, lines_stream,
    read_latest_counts,
)


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one per call, to simulate files arriving."""
    chunks = df.randomSplit([1.0] * parts, seed=3)
    return [lambda c=c, i=i: c.coalesce(1).write.mode("append").parquet(folder) for i, c in enumerate(chunks)]


def test_ingest_survives_restarts_without_loss_or_repeats(spark, data_root, scratch_dir):
    src = spark.read.parquet(f"{data_root}/sf0.001/incidents_2010s.parquet")
    inbox, table, ck = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ck"))
    arrivals = _split_into_files(src, inbox, 3)
    arrivals[0]()
    ingest_stream(export_stream(spark, inbox), table, ck).awaitTermination()
    ingest_stream(export_stream(spark, inbox), table, ck).awaitTermination()  # restart, nothing new
    arrivals[1]()
    arrivals[2]()
    ingest_stream(export_stream(spark, inbox, max_files_per_trigger=1), table, ck).awaitTermination()
    got = spark.read.parquet(table)
    expected = typed_incidents(src)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_firearm_counts_restart_does_not_double_count(spark, data_root, scratch_dir):
    src = spark.read.parquet(f"{data_root}/sf0.001/incidents_2020s.parquet")
    inbox, table, ck = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ck"))
    arrivals = _split_into_files(src, inbox, 2)
    arrivals[0]()
    firearm_counts_stream(export_stream(spark, inbox), table, ck).awaitTermination()
    arrivals[1]()
    firearm_counts_stream(export_stream(spark, inbox), table, ck).awaitTermination()
    firearm_counts_stream(export_stream(spark, inbox), table, ck).awaitTermination()
    got = read_latest_counts(spark, table, ["area", "year"]).agg(F.sum("incident_count")).first()[0]
    from beatline.functions import parse_date
    expected = src.where(F.col("area").isNotNull() & parse_date("date_occ").isNotNull()).count()
    assert got == expected


def test_stream_day_parts_equal_batch(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/incident_lines.parquet")
    inbox, table, ck = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ck"))
    for arrive in _split_into_files(lines, inbox, 2):
        arrive()
    headers = lines.where(F.col("line_no") == 1).select("value").distinct()
    day_parts_counts_stream(lines_stream(spark, inbox, max_files_per_trigger=1), headers, table, ck).awaitTermination()
    got = sorted(map(tuple, read_latest_counts(spark, table, ["part_of_day"]).collect()))
    expected = sorted(map(tuple, day_parts_from_lines(lines).collect()))
    assert got == expected


def test_csv_round_trip_and_csv_stream(spark, data_root, scratch_dir):
    from beatline.sources.readers import read_export_csv
    from beatline.streaming import export_csv_stream
    src = spark.read.parquet(f"{data_root}/odd/incidents_2020s.parquet")
    folder = os.path.join(scratch_dir, "csv")
    (src.write.option("header", True).option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = read_export_csv(spark, folder)
    # Empty texts come back NULL by design; compare with that normalisation.
    expected = src.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                            for c, t in src.dtypes])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    ingest_stream(export_csv_stream(spark, folder), table, ck).awaitTermination()
    assert spark.read.parquet(table).count() == src.count()


def test_watermark_drops_rows_for_closed_months(spark, scratch_dir):
    from beatline.sources.layouts import EXPORT_SCHEMA
    from beatline.streaming import monthly_counts_stream

    def batch(dates):
        # Made-up incident rows: only the occurrence date matters here.
        rows = []
        for d in dates:
            r = dict.fromkeys(EXPORT_SCHEMA.names)
            r.update(dr_no="1", date_occ=d)
            rows.append(tuple(r[n] for n in EXPORT_SCHEMA.names))
        return spark.createDataFrame(rows, EXPORT_SCHEMA)

    inbox, table, ck = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ck"))
    batch(["01/10/2019 12:00:00 AM"] * 3 + ["02/10/2019 12:00:00 AM"] * 2).coalesce(1).write.parquet(inbox)
    monthly_counts_stream(export_stream(spark, inbox), table, ck, lateness="31 days").awaitTermination()
    # June arrives, so January and February close; a late January row is then dropped.
    batch(["06/01/2019 12:00:00 AM"]).coalesce(1).write.mode("append").parquet(inbox)
    monthly_counts_stream(export_stream(spark, inbox), table, ck, lateness="31 days").awaitTermination()
    batch(["01/20/2019 12:00:00 AM"]).coalesce(1).write.mode("append").parquet(inbox)
    monthly_counts_stream(export_stream(spark, inbox), table, ck, lateness="31 days").awaitTermination()
    got = {(r.year, r.month): r.incident_count for r in spark.read.parquet(table).collect()}
    assert got == {(2019, 1): 3, (2019, 2): 2}


def test_stream_day_parts_restart_counts_each_line_once(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/odd/incident_lines.parquet")
    inbox, table, ck = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ck"))
    arrivals = _split_into_files(lines, inbox, 3)
    headers = lines.where(F.col("line_no") == 1).select("value").distinct()
    arrivals[0]()
    day_parts_counts_stream(lines_stream(spark, inbox), headers, table, ck).awaitTermination()
    arrivals[1]()
    arrivals[2]()
    day_parts_counts_stream(lines_stream(spark, inbox), headers, table, ck).awaitTermination()
    day_parts_counts_stream(lines_stream(spark, inbox), headers, table, ck).awaitTermination()
    got = sorted(map(tuple, read_latest_counts(spark, table, ["part_of_day"]).collect()))
    expected = sorted(map(tuple, day_parts_from_lines(lines).collect()))
    assert got == expected
