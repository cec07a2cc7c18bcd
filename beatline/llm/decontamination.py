"""Finds benchmark passages inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.tables import once, own_name, row_key, written

#: Benchmark shingles up to this number (24 bytes each) are sent to all tasks; more are joined by a shuffle.
SENT_SHINGLES = 1_000_000
#: Fingerprints may differ in this many of their 64 bits. Texts of similarity 0.8 differ in about 10.
RADIUS = 20
#: Keeps rounding errors from excluding a window that is just similar enough.
SLACK = 1e-9


def shingles(text: Column | str, width: int) -> Column:
    """A hash for each run of ``width`` lower-cased words of a text; null for shorter texts."""
    def hashes(words: Column) -> Column:
        return F.when(F.size(words) >= width, F.transform(
            F.sequence(F.lit(0), F.size(words) - width),
            lambda k: F.xxhash64(*(F.get(words, k + n) for n in range(width)))))

    return once(hashes, F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), r"\s+"))


def fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash per key from rows (keys, shingle, n): a bit is set where the weights of shingles with it prevail."""
    votes = [F.sum(F.when(F.expr(f"shiftright(shingle, {k}) & 1") == 1, F.col("n")).otherwise(-F.col("n"))).alias(f"v{k}")
             for k in range(64)]
    bits = [F.when(F.col(f"v{k}") > 0, F.expr(f"shiftleft(1L, {k})")).otherwise(F.lit(0).cast("long")) for k in range(64)]
    joined = bits[0]
    for bit in bits[1:]:
        joined = joined.bitwiseOR(bit)
    return shingles.groupBy(*keys).agg(*votes).select(*keys, joined.alias("fp"))


def _blocks(fp: str = "fp") -> Column:
    """The fingerprint cut into RADIUS + 1 blocks: any two within RADIUS bits have an equal block."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.explode(F.array(*(F.struct(F.lit(k).alias("no"), F.expr(
        f"shiftrightunsigned({fp}, {a}) & {(1 << (b - a)) - 1}L").alias("bits")) for k, (a, b) in enumerate(
            zip(edges, edges[1:])))))


def rare_shingles(parts: DataFrame, similarity: float) -> DataFrame:
    """(item, shingle): so many of each item's rarest shingles that every similar window has one of them.

    ``parts`` counts the shingles of each item: (item, length, shingle, n). A
    window of the given similarity lacks at most a share of 1 - similarity of them.
    """
    number = parts.groupBy("shingle").agg(F.count(F.lit(1)).alias("items"))
    before = F.sum("n").over(Window.partitionBy("item").orderBy("items", "shingle")) - F.col("n")
    return (parts.join(number, "shingle").withColumn("before", before)
            .where(F.col("before") <= F.col("length") * (1 - similarity) + SLACK).select("item", "shingle"))


def best_windows(texts: DataFrame, pairs: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """(row, item, length, start) of the window of each item's length that has most in common with it, if that is enough.

    ``texts`` has a row per shingle (row, size, pos, shingle), ``pairs`` the
    (row, item) to look at. A shingle counts for all windows that reach it, but in each
    no more often than the item has it. So it starts to count with one window and
    ends with another, and a running total over these changes gives what each
    window has in common with the item. No start is left out, and the work is
    that of the shingles in common.
    """
    places = (texts.join(pairs, "row").join(parts, ["item", "shingle"]).groupBy("row", "size", "item", "length", "shingle", "n")
              .agg(F.array_sort(F.collect_list("pos")).alias("at")))
    # the n-th occurrence before this one has to lie outside the window
    first = lambda pos, k: F.greatest(pos - F.col("length") + 1, F.coalesce(F.get("at", k - F.col("n").cast("int")) + 1, F.lit(0)), F.lit(0))
    changes = F.flatten(F.transform("at", lambda pos, k: F.array(
        F.struct(first(pos, k).alias("start"), F.lit(1).alias("step")), F.struct((pos + 1).alias("start"), F.lit(-1).alias("step")))))
    steps = (places.select("row", "size", "item", "length", F.explode(changes).alias("change"))
             .groupBy("row", "size", "item", "length", "change.start").agg(F.sum("change.step").alias("step")))
    common = F.sum("step").over(Window.partitionBy("row", "item").orderBy("start"))
    window = F.least("length", F.col("size") - F.col("start"))
    found = steps.withColumn("common", common).withColumn("share", F.col("common") / (window + F.col("length") - F.col("common")))
    best = F.max(F.struct("share", (-F.col("start")).alias("before"))).alias("best")
    return (found.where(F.col("start") < F.col("size")).groupBy("row", "item", "length").agg(best)
            .where(F.col("best.share") >= similarity - SLACK).select("row", "item", "length", (-F.col("best.before")).alias("start")))


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """One row (id, row, item, start_word, similarity) per benchmark item found in a document.

    Documents that have one of an item's rarest shingles are looked at more
    closely. A window as long as the item is laid where the two have most in
    common. Its SimHash fingerprint meets the item's in equal blocks, is compared
    by Hamming distance and then exactly: shingle counts in common over the
    larger counts. Items shorter than a shingle, and null texts, match nothing.
    ``row`` is a key of the document's id and text (see ``row_key``); rows that
    repeat share it and are one row here. Ids may be null.
    """
    known = written(benchmark.select(F.col(item_col).alias("name"), shingles(item_text_col, shingle_words).alias("shingles"))
                    .where("shingles is not null").withColumn("length", F.size("shingles"))
                    .withColumn("item", F.monotonically_increasing_id()), "items")
    parts = written(known.select("item", "length", F.explode("shingles").alias("shingle"))
                    .groupBy("item", "length", "shingle").agg(F.count("shingle").alias("n")), "item-shingles")
    rare = written(rare_shingles(parts, similarity), "rare-shingles")
    if rare.count() <= SENT_SHINGLES:
        rare = F.broadcast(rare)
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    # the outer form, as a plain one makes Spark compute the shingles twice, for a filter on their number
    pairs = written(rows.select("row", F.explode_outer(shingles("text", shingle_words)).alias("shingle"))
                    .join(rare, "shingle").select("row", "item").distinct(), "passage-candidates")
    texts = rows.join(pairs.select("row").distinct(), "row").dropDuplicates(["row"]).select(
        "id", "row", shingles("text", shingle_words).alias("shingles"))
    texts = written(texts.select("id", "row", F.size("shingles").alias("size"), F.posexplode("shingles").alias("pos", "shingle")),
                    "candidate-texts")

    window = ["row", "item", "length", "start"]  # ids may be null, so they are carried along and never joined on
    laid = written(best_windows(texts.drop("id"), pairs, parts, similarity), "windows")
    inside = (laid.withColumn("pos", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)))
              .join(texts, ["row", "pos"]).groupBy("id", *window, "shingle").agg(F.count("shingle").alias("n")))
    inside = written(inside, "window-shingles")
    prints = fingerprints(inside, ["id", *window])
    item_prints = fingerprints(parts, ["item"]).withColumnRenamed("fp", "item_fp")
    near = (prints.withColumn("block", _blocks()).join(item_prints.withColumn("block", _blocks("item_fp")), ["item", "block"])
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS).select(*window).distinct())
    # repeated passages compress so well that Spark takes their shingles for a small table, which it would send to all tasks
    common = (near.join(inside.hint("merge"), window).join(parts.withColumnRenamed("n", "n2").drop("length"), ["item", "shingle"], "left")
              .groupBy("id", *window).agg(F.sum(F.least("n", F.coalesce("n2", F.lit(0)))).alias("common"), F.sum("n").alias("size")))
    found = (common.withColumn("similarity", F.col("common") / (F.col("size") + F.col("length") - F.col("common")))
             .where(F.col("similarity") >= similarity).join(known.select("item", "name"), "item"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return found.groupBy("id", "row", "name").agg(best).select(
        F.col("id").alias(id_col), "row", F.col("name").alias(item_col), (-F.col("best.before")).alias("start_word"),
        F.col("best.similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the rows that contain a benchmark passage; all columns are kept as they are."""
    key, gone = own_name("row"), own_name("gone")
    found = find_passages(docs, benchmark, id_col=id_col, text_col=text_col, **options).select(F.col("row").alias(gone))
    return docs.withColumn(key, row_key(id_col, text_col)).join(found, F.col(key) == F.col(gone), "left_anti").drop(key)
