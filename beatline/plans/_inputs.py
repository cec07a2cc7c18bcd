"""Shared table access and derived columns for the job entry points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import parse_date, parse_int
from beatline.sources.readers import NEWER_EXPORT, OLDER_EXPORT, read_exports, read_table


def all_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both exports, union by position, repeats kept."""
    return read_exports(spark, base_dir)


def older_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, OLDER_EXPORT)


def newer_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, NEWER_EXPORT)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def occurred_on() -> Column:
    return parse_date("date_occ")


def reported_on() -> Column:
    return parse_date("date_rptd")


def occurrence_year() -> Column:
    return F.year(occurred_on())


def time_hhmm() -> Column:
    return parse_int("time_occ")
