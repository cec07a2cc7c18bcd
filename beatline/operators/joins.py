"""Join-strategy hints.

The four strategies are Spark's own join hints; a hint that cannot apply to a
join (``merge`` on a keyless join, say) is ignored by the planner with a
warning, which is the documented fallback.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks that a nested loop over keyed rows compares at most on either side.
BLOCKS = 1 << 13

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")


def hinted(df: DataFrame, strategy: str | None) -> DataFrame:
    """Attach a join-strategy hint; ``None`` leaves the choice to the planner."""
    if strategy is None:
        return df
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {JOIN_STRATEGIES}")
    return df.hint(strategy)


def block_nested_loop(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on ``on`` by a nested loop over blocks of rows instead of single rows.

    A block holds the rows whose keys have the same hash, so that only the few
    thousand blocks of each side are compared all with all. Rows are compared
    within the blocks that meet.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.dropna(subset=on).groupBy(F.pmod(F.xxhash64(*on), F.lit(BLOCKS)).alias("__block")).agg(
            F.collect_list(F.struct(*df.columns)).alias(name))

    met = blocks(left, "__left").join(hinted(blocks(right, "__right"), "shuffle_replicate_nl"), "__block")
    rows = met.select(F.explode("__left").alias("__l"), "__right")
    equal = lambda r: reduce(and_, (r[c] == F.col("__l")[c] for c in on))
    return rows.select("__l", F.explode(F.filter("__right", equal)).alias("__r")).select(
        *(F.col("__l")[c].alias(c) for c in [*on, *(c for c in left.columns if c not in on)]),
        *(F.col("__r")[c].alias(c) for c in right.columns if c not in on))


def hinted_join(left: DataFrame, right: DataFrame, on, strategy: str | None = None,
                how: str = "inner") -> DataFrame:
    """Join with the hint on the right side; ``on=None`` is a keyless (cross) join.

    Inner nested loops on a list of key columns go over blocks of rows, as both sides may be large.
    """
    if strategy == "shuffle_replicate_nl" and how == "inner" and isinstance(on, list):
        return block_nested_loop(left, right, on)
    right = hinted(right, strategy)
    if on is None:
        return left.crossJoin(right)
    return left.join(right, on=on, how=how)
