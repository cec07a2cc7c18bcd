"""Joins rows whose sets of items are similar, without comparing all rows of a group.

Two sets with a Jaccard similarity of ``least`` or more share so many items that
they must also share two of their rarest ones. So each set is listed under the
pairs of its rarest items only, as many as are needed (its prefix), for every size
that a similar set can have. Sets that meet there are compared in full.

Where only the most similar set is asked for, short sets need no comparison at all:
they are listed under their subsets, and of all sets that hold a subset only the
nearest one is kept.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keeps rounding errors of products such as 0.6 * 5 from shortening a prefix.
SLACK = 1e-9
#: Sets of up to this many items are found by their subsets, at most 2 ** SHORT each.
SHORT = 6


def rarest_first(sets: DataFrame, group: str, items: str) -> DataFrame:
    """The rows of ``sets`` with ``ranked``, their items from the rarest to the most frequent one of the group.

    (group, items) must be distinct. Rows without items are left out.
    """
    each = sets.withColumn("__item", F.explode(items))
    counts = each.groupBy(F.col(group).alias("__group"), F.col("__item").alias("__of")).agg(F.count(F.lit(1)).alias("n"))
    counted = each.join(counts, (F.col(group) == F.col("__group")) & (F.col("__item") == F.col("__of")))
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("n", F.col("__item").alias("item")))), lambda x: x["item"])
    return counted.groupBy(*sets.columns).agg(ranked.alias("ranked"))


def _fewest(size: Column, least: float) -> Column:
    """How many items a set of ``size`` shares at least with a similar one."""
    return F.ceil(size * least - SLACK).cast("int")


def _signatures(least: float) -> Column:
    """Pairs of items from the prefix, or single ones where similar sets may share only one."""
    shared = F.ceil((F.col("size") + F.col("other")) * (least / (1 + least)) - SLACK).cast("int")
    prefix = F.slice("ranked", F.lit(1), F.col("size") - shared + F.least(shared, F.lit(2)))
    pairs = F.flatten(F.transform(prefix, lambda x, k: F.transform(
        F.slice(prefix, k + 2, F.size("ranked")), lambda y: F.array(x, y))))
    return F.when(shared > 1, pairs).otherwise(F.transform(prefix, lambda x: F.array(x)))


def join_similar_sets(left: DataFrame, right: DataFrame, group: str, items: str, least: float, above: int = 0) -> DataFrame:
    """Pairs (group, left_items, right_items, similarity) of distinct sets with a Jaccard similarity of at least ``least``.

    ``items`` are arrays without repeats or nulls. Only sets of equal, non-null
    ``group`` are paired, each pair once. Equal sets of many rows are one set
    here, so join the pairs back on ``group`` and the sorted items. Pairs of two
    sets with up to ``above`` items each are left out.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    sides = [rows.select(group, F.array_sort(items).alias(items), F.lit(flag).alias("left"))
             .where(F.size(items) >= _fewest(F.lit(above + 1), least)) for rows, flag in ((left, True), (right, False))]
    sets = (sides[0].union(sides[1]).where(F.col(group).isNotNull()).groupBy(group, items)
            .agg(F.max("left").alias("left"), F.max(~F.col("left")).alias("right")))
    size = F.size(items)
    listed = (rarest_first(sets, group, items).withColumn("size", size)
              .withColumn("other", F.explode(F.sequence(_fewest(size, least), F.floor(size / least + SLACK).cast("int"))))
              .where(F.greatest("size", "other") > above).withColumn("signature", F.explode(_signatures(least))))
    # hashes keep the rows short; sets that meet by chance alone fail the comparison
    of_set = F.xxhash64(group, items)
    one = listed.where("left").select(F.xxhash64(group, "size", "other", "signature").alias("met"), of_set.alias("left_set"))
    two = listed.where("right").select(F.xxhash64(group, "other", "size", "signature").alias("met"), of_set.alias("right_set"))
    met = one.join(two, "met").select("left_set", "right_set").distinct()
    shared = F.size(F.array_intersect("left_items", "right_items"))
    similarity = shared / (F.size("left_items") + F.size("right_items") - shared)
    lefts = sets.where("left").select(group, F.col(items).alias("left_items"), of_set.alias("left_set"))
    rights = sets.where("right").select(F.col(group).alias("__group"), F.col(items).alias("right_items"), of_set.alias("right_set"))
    return (met.join(lefts, "left_set").join(rights, "right_set").where(F.col(group) == F.col("__group"))
            .where(F.greatest(F.size("left_items"), F.size("right_items")) > above)
            .withColumn("similarity", similarity).where(F.col("similarity") >= least)
            .select(group, "left_items", "right_items", "similarity"))


def _subsets(sets: DataFrame, items: str, least: float) -> DataFrame:
    """Short sets, once for each ``subset`` of ``shared`` items that they can have in common with a similar set."""
    def large(size: int) -> Column:
        return F.array(*(F.struct(F.lit(shared).alias("shared"), F.concat_ws(" ", *(F.get(items, k) for k in chosen)).alias("subset"))
                         for shared in range(math.ceil(size * least - SLACK), size + 1)
                         for chosen in combinations(range(size), shared)))

    by_size = F.coalesce(*(F.when(F.size(items) == size, large(size)) for size in range(1, SHORT + 1)))
    return sets.select("*", F.inline(by_size))


def most_similar_sets(left: DataFrame, right: DataFrame, group: str, items: str, name: str, least: float) -> DataFrame:
    """(group, items, similarity, name): for each distinct set of ``left``, the most similar one of ``right``.

    Only sets of equal ``group`` with a Jaccard similarity of at least ``least``
    count; of equally similar ones, that with the lowest ``name``. ``items`` are
    sorted arrays of texts without spaces, repeats or nulls.

    A set that shares exactly a given subset is the more similar the fewer items
    it has, so one set per subset is enough, however many hold it.
    """
    wanted = left.select(group, items).distinct()
    known = right.groupBy(group, items).agg(F.min(name).alias(name))
    nearest = (_subsets(known, items, least).groupBy("subset", group)
               .agg(F.min(F.struct(F.size(items).alias("size"), name)).alias("nearest")))
    similarity = F.col("shared") / (F.size(items) + F.col("nearest.size") - F.col("shared"))
    short = (_subsets(wanted, items, least).join(nearest, ["subset", group])
             .select(group, items, similarity.alias("similarity"), f"nearest.{name}").where(F.col("similarity") >= least))
    long = (join_similar_sets(wanted, known, group, items, least, above=SHORT)
            .join(known.withColumnRenamed(items, "right_items"), [group, "right_items"])
            .select(group, F.col("left_items").alias(items), "similarity", name))
    return (short.union(long).groupBy(group, items)
            .agg(F.min(F.struct((-F.col("similarity")).alias("apart"), name)).alias("best"))
            .select(group, items, (-F.col("best.apart")).alias("similarity"), f"best.{name}"))
