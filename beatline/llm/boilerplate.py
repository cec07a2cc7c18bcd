"""Removes lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.tables import own_name, row_key, written

#: An estimate this far, as a share, from the limit is replaced by an exact count.
UNSURE = 0.25


def line_spread(docs: DataFrame, min_sites: int = 10, site_col: str = "source", id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Lines seen on at least ``min_sites`` distinct sites: (line key, sites, first place).

    Each line hash has a HyperLogLog sketch of its sites. Sketches are built
    before the shuffle and merged after it, so a line in a third of all
    documents is a few small rows. Where the estimate is near the limit, sites
    are counted exactly. Null sites count for nothing, blank lines are skipped.
    """
    lines = _lines(docs, id_col, text_col, site_col)
    spread = written(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), 10)).alias("sites"),
                                  F.min(F.struct(F.col("id").isNull(), "id", "row", "at")).alias("first"))
        .where(F.col("sites") >= min_sites * (1 - UNSURE)), "line-spread")
    unsure = spread.where(F.col("sites") <= min_sites * (1 + UNSURE))
    exact = (lines.join(unsure.select("line"), "line", "left_semi").groupBy("line")
             .agg(F.countDistinct("site").alias("exact")))
    return (spread.join(exact, "line", "left").withColumn("sites", F.coalesce("exact", "sites"))
            .where(F.col("sites") >= min_sites).select("line", "sites", "first"))


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str | None = None) -> DataFrame:
    """(line hash, row, id, position[, site]) for every line that is not blank."""
    site = [F.col(site_col).alias("site")] if site_col else []
    cut = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), *site,
                      F.posexplode_outer(F.split(text_col, "\n")).alias("at", "text"))
    return cut.where(F.trim("text") != "").withColumn("line", row_key(F.trim("text"))).drop("text")


def drop_boilerplate(docs: DataFrame, min_sites: int = 10, site_col: str = "source", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share.

    One copy of each such line stays: the first one in the row of the smallest
    id. All rows and columns are kept; a text may become empty. Null texts stay
    null. Repeated rows are changed alike. ``lines_removed`` is added (replacing
    a column of that name).
    """
    spread = written(line_spread(docs, min_sites, site_col, id_col, text_col), "boilerplate")
    places = _lines(docs, id_col, text_col).join(spread, "line").where(
        (F.col("first.row") != F.col("row")) | (F.col("first.at") != F.col("at")))
    row, gone, lines = own_name("row"), own_name("gone"), own_name("lines")
    changed = places.groupBy(F.col("row").alias(row)).agg(F.collect_set("at").alias(gone))
    # one map per text, so that a long text looks up each of its lines in a set instead of a list
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(gone, F.array().cast("array<int>")))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda k: F.get(F.col(lines), k)), "\n"))
    keyed = docs.drop("lines_removed").withColumn(row, row_key(id_col, text_col))
    joined = keyed.join(changed, row, "left").withColumn(lines, F.when(F.col(gone).isNotNull(), F.split(text_col, "\n")))
    columns = [text.alias(text_col) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias("lines_removed"))
