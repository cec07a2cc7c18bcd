"""Top-k operators.

``top_k_per_group`` is a ``row_number() <= k`` filter, which Spark plans as a
``WindowGroupLimit`` before the shuffle: each task forwards only its k best
rows per group, so a hot group does not move all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.joins import hinted


def top_k_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """At most k rows per group, numbered 1..k without gaps or shared ranks."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first k rows in the given order (planned as TakeOrderedAndProject).

    With ``rank_col``, the k survivors are numbered 1..k; the numbering window
    only ever sees those k rows.
    """
    out = df.orderBy(*order).limit(k)
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out


def bottom_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[Column] = (),
             drop_nulls: bool = False, rank_col: str | None = None) -> DataFrame:
    """The k smallest rows; NULLs rank lowest unless ``drop_nulls``."""
    if drop_nulls:
        df = df.where(F.col(by).isNotNull())
    return top_k(df, [F.col(by).asc_nulls_first(), *tiebreak], k, rank_col)


def join_ranked(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], order: Sequence[Column], k: int,
                strategy: str | None = None) -> DataFrame:
    """Facts whose key is among the first k dimension rows in ``order`` (an inner join).

    The k rows are chosen before the join, so a chosen key without facts still
    takes a slot and a key on two chosen rows matches twice.
    """
    return facts.join(hinted(top_k(dim, order, k), strategy), on)
