"""Trailing sums over calendar series, computed without a global window.

Each (key, period, value) row is copied to the ``width`` periods it
contributes to and summed there, so the work is spread over all tasks instead
of funnelling a whole series through one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trailing_sum(df: DataFrame, keys: Sequence[str], period: str, value: str, width: int,
                 out: str) -> DataFrame:
    """Sum of ``value`` over each present period and the ``width - 1`` periods before it.

    ``period`` must be an integer index (days or months since an epoch); periods
    without a row add 0. Only periods present in ``df`` are returned.
    """
    spread = (df.select(*keys, F.col(period).alias("__src"), F.col(value).alias("__v"))
                .withColumn("__lag", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
                .select(*keys, (F.col("__src") + F.col("__lag")).alias(period), "__v")
                .groupBy(*keys, period).agg(F.sum("__v").alias(out)))
    return df.join(spread, on=[*keys, period], how="inner")
