"""Near-duplicate embeddings by random hyperplanes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import acos, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.components import connected_components
from beatline.llm.tables import row_key, written

#: A group of this many members is compared in one piece. One of n times as many is cut into sqrt(n) blocks that meet
#: two by two, so that neither the pieces nor the number of copies of a member grow with the group.
PIECE = 64
#: Vectors that are multiplied with as many others at a time.
STEP = 2048
#: Bytes of a signature that belong to one table: 16 hyperplanes.
TABLE_BYTES = 2


def signatures(vectors: np.ndarray, tables: int, seed: int = 0) -> np.ndarray:
    """For each vector, on which side of random hyperplanes it lies: TABLE_BYTES bytes for each table."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * TABLE_BYTES * 8))
    return np.packbits(vectors @ planes > 0, axis=1)


def _signed(tables: int) -> Callable:
    """Puts the signature in place of the vector; null for one that can have no cosine."""

    def sign(batches):
        for batch in batches:
            column = batch.column("vector")
            found: list = [None] * len(column)
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]):
                at = np.flatnonzero(sizes == size)
                vectors = _matrix(column.take(pa.array(at)), size)
                sound = np.isfinite(vectors).all(1) & vectors.any(1)
                for k, own in zip(at[sound].tolist(), signatures(vectors[sound], tables), strict=True):
                    found[k] = own.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.drop_columns("vector").columns, pa.array(found, pa.binary())],
                                             [*batch.drop_columns("vector").schema.names, "signs"])

    return sign


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length in double precision; null components become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _alike(batch: pa.RecordBatch, least: float) -> Callable:
    """Tells which rows have signatures that vectors of cosine ``least`` could have, to five standard deviations."""
    signs = np.frombuffer(b"".join(batch.column("signs").to_pylist()), np.uint16).reshape(len(batch), -1)
    bits, apart = signs.shape[1] * 16, acos(least) / pi
    most = bits * apart + 5 * sqrt(bits * apart * (1 - apart))
    return lambda a, b: np.bitwise_count(signs[a] ^ signs[b]).sum(1, dtype=np.int64) <= most


def _directions(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors at length one; all rows of a group have vectors of one size, and shorter ones end in zeros."""
    column = batch.column("vector")
    sizes = pc.list_value_length(column).to_numpy()
    vectors = np.zeros((len(sizes), sizes.max()))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        vectors[at, :size] = _matrix(column.take(pa.array(at)), size)
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by group, one and two, cut between groups; with each row's number of its group."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        number = _numbered(held)
        last = int(np.searchsorted(number, number[-1])) if len(number) else 0
        if last:
            yield held.slice(0, last), number[:last]
            held = held.slice(last)
    if held is not None and len(held):
        yield held, _numbered(held)


def _numbered(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch.column(c).to_numpy() for c in ("group", "one", "two")])
    return np.concatenate(([0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))))[:len(batch)]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives all that the links a-b connect the same, least root."""
    while True:
        differ = root[a] != root[b]
        if not differ.any():
            return
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _candidates(least: float) -> Callable:
    """Keeps the members of each group that have a partner there with a near enough signature.

    Compares members a step of the sorted rows at a time, and only as long as one of both has no partner yet.
    """

    def find(batches):
        for batch, group in _whole_groups(batches):
            alike, has, a = _alike(batch, least), np.zeros(len(batch), bool), np.arange(len(batch))
            for step in range(1, len(batch)):
                a = a[:np.searchsorted(a, len(batch) - step)]
                a = a[group[a] == group[a + step]]
                if not len(a):
                    break
                left = a[~(has[a] & has[a + step])]
                left = left[alike(left, left + step)]
                has[left] = has[left + step] = True
            yield batch.select(["node", "table", "group"]).take(pa.array(np.flatnonzero(has)))

    return find


def _links(least: float) -> Callable:
    """(node, links, root) for members with links, of all pairs within each group.

    A pair that shares several groups counts in that of its first common table alone.
    """

    def link(batches):
        for batch, group in _whole_groups(batches):
            node, copies, block, one, two, table = (batch.column(c).to_numpy() for c in (
                "node", "copies", "block", "one", "two", "table"))
            signs = np.frombuffer(b"".join(batch.column("signs").to_pylist()), np.uint16).reshape(len(batch), -1)
            vectors, links, root = _directions(batch), np.zeros(len(node), np.int64), np.arange(len(node))
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=group[-1] + 1))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                middle = start if one[start] == two[start] else start + int(np.searchsorted(block[start:end], two[start]))
                for a in range(start, end if middle == start else middle, STEP):
                    for b in range(a if middle == start else middle, end, STEP):
                        stop = min(a + STEP, end if middle == start else middle)
                        x, y = np.nonzero(vectors[a:stop] @ vectors[b:min(b + STEP, end)].T >= least)
                        x, y = x + a, y + b
                        new = (x < y) & ((signs[x] == signs[y]).argmax(1) == table[x])
                        x, y = x[new], y[new]
                        np.add.at(links, x, copies[y])
                        np.add.at(links, y, copies[x])
                        _join(root, x, y)
            has = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[has], links[has], node[root[has]])],
                                             ["node", "links", "root"])

    return link


def _meetings(members: DataFrame, name: str) -> DataFrame:
    """Brings the rows of each ``group`` together; those of a large group in blocks, two by two."""
    full = written(members.groupBy("group").count().where(F.col("count") > PIECE)
                   .select("group", F.ceil(F.sqrt(F.col("count") / PIECE)).cast("int").alias("blocks")), name)
    blocked = (members.join(full, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .withColumn("block", F.pmod(F.hash("node"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (blocked.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
            .drop("other", "blocks").repartition("group", "one", "two").sortWithinPartitions("group", "one", "two", "block"))


def similar_vectors(rows: DataFrame, least: float = 0.98, tables: int = 16, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row (id, n_links, component_id, kept) per vector.

    Vectors with equal labels and a cosine of at least ``least`` are linked.
    Equal vectors are one class, compared once and counted with all copies.
    Classes meet where all 16 signs of one of ``tables`` tables are equal. At
    first only signatures travel there. Vectors follow where a class has a
    partner with a near enough signature; there, pairs are compared in double
    precision, so no link is wrong. At a cosine of 0.98 a
    sign differs with a chance of 0.064, so two vectors miss each other in all
    16 tables with a chance of one in a thousand, and less the more alike they
    are or the more vectors lie near both.

    Null labels, ids and vectors, and vectors that are zero, of no length or
    hold null or non-finite components link with nothing; a null id has a null
    component. Vectors of different lengths are never linked. Rows that share
    an id share their links.
    """
    kind = rows.schema[vector_col].dataType.simpleString()
    vector = F.col(vector_col) if kind == "array<float>" else F.col(vector_col).cast("array<double>")
    source = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"),
                         F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col, F.size(vector_col))).alias("space"),
                         row_key(F.col(label_col), vector).alias("class"))
    signed = source.mapInArrow(_signed(tables), "id long, space long, class struct<a: long, b: int>, signs binary")
    sound = F.col("id").isNotNull() & F.col("space").isNotNull() & F.col("signs").isNotNull()
    signed = written(signed.withColumn("class", F.when(sound, F.col("class"))), "vector-signs")
    classes = written(signed.where("class is not null").groupBy("class").agg(
        F.min("id").alias("node"), F.count("id").alias("copies"), F.first("space").alias("space"),
        F.first("signs").alias("signs")), "vector-classes")
    places = F.array(*(F.xxhash64("space", F.lit(k), F.substring("signs", k * TABLE_BYTES + 1, TABLE_BYTES))
                       for k in range(tables)))
    buckets = classes.select("node", "signs", F.posexplode(places).alias("table", "group"))
    near = _meetings(buckets, "full-buckets").mapInArrow(_candidates(least), "node long, table int, group long").distinct()
    near = written(near.join(classes.select("node", "class", "copies", "signs"), "node"), "vector-candidates")

    vectors = (source.withColumnRenamed("id", "node").join(near.select("class", "node").distinct(), ["class", "node"])
               .dropDuplicates(["class", "node"]).select("node", "vector"))
    members = near.drop("class").join(vectors, "node")
    links = written(_meetings(members, "full-groups").mapInArrow(_links(least), "node long, links long, root long"), "vector-links")
    joined = connected_components(links.select("node", "root"))
    known = (classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(joined, "node", "left")
             .select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    result = signed.select("id", "class").join(written(known, "vector-components"), "class", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (F.col("id") == component).alias("kept"))
