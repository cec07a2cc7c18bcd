"""Counting aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, of: str | None = None, out: str = "incident_count") -> DataFrame:
    """Rows per key (``of=None``) or non-NULL values of ``of`` per key; NULL keys form their own group."""
    counted = F.count(F.lit(1)) if of is None else F.count(F.col(of))
    return df.groupBy(*keys).agg(counted.alias(out))
