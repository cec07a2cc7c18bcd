"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.tables import written


def byte_shards(docs: DataFrame, shards: int = 24, overhead: int = 8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row (id, size, text_crc32, shard, slot) per document, shards contiguous in order of id.

    A document's size is its UTF-8 bytes plus ``overhead``. Rows are dealt by
    ranges of id; prefix sums within a range start from the totals of the
    ranges before it, so no task sees more than its range. The total is cut at
    equal targets; a document belongs to the shard in which its middle lies, so
    shards differ by about one document. ``slot`` counts from 0 within a shard.
    Null texts have no bytes and a null checksum; null ids come first. Repeated
    rows are placed one by one. An empty table gives no rows.
    """
    sizes = written(docs.select(F.col(id_col).alias("id"),
                                (F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(overhead).cast("long")).alias("size"),
                                F.crc32(F.col(text_col).cast("binary")).alias("text_crc32")), "sizes")
    order = ["id", "text_crc32", "size"]
    dealt = written(sizes.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    totals = dealt.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("size").alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    total = dealt.agg(F.sum("size").alias("total"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ends = dealt.select("*", F.sum("size").over(within).alias("upto"), F.count("size").over(within).alias("nth"))
    placed = ends.join(F.broadcast(totals), "range").crossJoin(F.broadcast(total)).select(
        "id", "size", "text_crc32", (F.col("rows_before") + F.col("nth")).alias("rank"),
        F.expr(f"cast((2 * (bytes_before + upto) - size) * {shards} div (2 * total) as int)").alias("shard"))
    placed = written(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))
