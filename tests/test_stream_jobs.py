"""Streaming jobs on tables that are folders of part files, stopped and started again."""

import os

import pytest
from pyspark.sql import functions as F

from beatline.plans import dayparts, ingest, streams

TABLES = ("incidents_2010s", "incidents_2020s", "incident_lines")


@pytest.fixture
def folders(spark, data_root, scratch_dir):
    """The smallest tables, each dealt at random over three part files."""
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").orderBy(F.rand(5)).repartition(3).write.parquet(
            f"{scratch_dir}/data/{name}.parquet")
    return f"{scratch_dir}/data"


def rows(df):
    return sorted(map(repr, df.collect()))


def test_jobs_equal_batch_results_and_resume(spark, folders, scratch_dir):
    incidents = spark.read.parquet(*(f"{folders}/{t}.parquet" for t in TABLES[:2]))
    lines = spark.read.parquet(f"{folders}/incident_lines.parquet")
    jobs = {
        streams.incremental_ingest_exports_job: ingest.ingest_incidents(incidents),
        streams.stream_day_parts_from_lines_job: dayparts.day_parts_from_lines(lines),
    }
    for job, expected in jobs.items():
        work = os.path.join(scratch_dir, job.__name__)
        assert rows(job(spark, folders, work)) == rows(expected)
        assert rows(job(spark, folders, work)) == rows(expected)  # resumes, nothing new


def test_no_row_of_the_backlog_is_late(spark, folders):
    found = streams.stream_monthly_counts_with_watermark_job(spark, folders)
    dated = ingest.ingest_incidents(spark.read.parquet(*(f"{folders}/{t}.parquet" for t in TABLES[:2])))
    expected = dated.groupBy(F.year("occurred_on").alias("year"), F.month("occurred_on").alias("month")).count()
    closed = found.join(expected, ["year", "month"])
    assert found.count() == closed.count() > 0
    assert closed.where("incident_count != count").count() == 0


def test_firearm_counts_cover_all_parts(spark, folders):
    found = streams.stream_firearm_counts_by_area_year_job(spark, folders)
    dated = ingest.ingest_incidents(spark.read.parquet(*(f"{folders}/{t}.parquet" for t in TABLES[:2])))
    assert found.agg(F.sum("incident_count")).first()[0] == dated.where("area_id is not null and occurred_on is not null").count()


def test_a_table_may_be_a_single_file(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert os.path.isfile(f"{base}/incident_lines.parquet")
    expected = dayparts.day_parts_from_lines(spark.read.parquet(f"{base}/incident_lines.parquet"))
    assert rows(streams.stream_day_parts_from_lines_job(spark, base)) == rows(expected)
