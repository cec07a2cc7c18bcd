"""Near-duplicate texts by SimHash fingerprints and Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.components import connected_components
from beatline.llm.tables import own_name, written

SEED = 42
#: Shingles hashed and counted at a time, which bounds the memory that a very long text needs.
BLOCK = 1 << 17
#: Fingerprints under one key that are compared pair by pair; fuller keys are linked through shared one-bit neighbours.
PAIRED = 32
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the perfect binary Golay code of length 23: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY = 0b110001110101


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased; words are runs without ASCII white space; a text with
    fewer words than a shingle is one shingle. A bit is set if it is set in
    more than half of the shingles' XXH64 values, repeats included. A text
    without words, or null, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1], ends[width - 1:]
    count, total = np.zeros(64, np.int64), len(starts)
    for k in range(0, total, BLOCK):
        pieces = [joined[i:j] for i, j in zip(starts[k:k + BLOCK].tolist(), ends[k:k + BLOCK].tolist(), strict=True)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(pieces))
        count += _bit_counts(hashes)
    bits = np.packbits(count * 2 > total, bitorder="little")
    return int(bits.view("<i8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the values have each of the 64 bits set."""
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255):  # sums of up to 255 bits fit a byte
        bits = np.unpackbits(hashes[k:k + 255].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return counts


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a long column."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64(), size=len(texts))

    return of_texts((F.col(text) if isinstance(text, str) else text).cast("binary"))


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(parity bits of each 12-bit message, error patterns of each syndrome, their number).

    Every 23-bit word is at most three bits from exactly one codeword. A word
    three bits away has five more codewords at four bits; with these as
    further keys, two words that differ in one bit always share a codeword.
    """
    parity = np.zeros(4096, np.int64)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY << (bit - 11)
        parity[message] = rest
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            found = errors[parity[error >> 11] ^ (error & 2047)]
            if weight < 4 or found[0].bit_count() == 3:
                found.append(error)
    table = np.array([e + [0] * (6 - len(e)) for e in errors])
    return parity, table, np.array([len(e) for e in errors])


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``fingerprints``, key) rows; any two within two bits share a key.

    Two differing bits leave one of the three segments equal, and one such
    segment is followed (in a circle) by one with at most one differing bit.
    A key holds the equal segment as it is and the next one as the index of a
    nearby codeword.
    """
    parity, errors, number = _golay()
    values, rows, keys = fingerprints.astype(np.uint64), [], []
    parts = [((values >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    for k in range(3):
        near = parts[(k + 1) % 3]
        syndrome = parity[near >> 11] ^ (near & 2047)
        for n in range(6):
            has = np.flatnonzero(number[syndrome] > n)
            codeword = (near[has] ^ errors[syndrome[has], n]) >> 11
            rows.append(has)
            keys.append((k << 34) | (parts[k][has] << 12) | codeword)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = golay_keys(batch.column("fp").to_numpy())
        taken = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([pa.array(keys), *taken.columns], ["key", "fp", "node"])


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most ``max_bits`` (0 to 2) apart.

    ``prints``: distinct fingerprints ``fp`` with a number ``node``. Candidates
    share a Golay key and are then compared. Keys with many members are not
    paired: their fingerprints are sent to every value one bit away, where at
    most 65 can meet, and all that meet are at most two bits apart.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    keys = written(prints.select("fp", "node").mapInArrow(_keyed, "key long, fp long, node long"), "simhash-keys")
    sizes = keys.groupBy("key").count().where("count > 1")
    sizes = written(sizes, "simhash-key-sizes")
    few = keys.join(sizes.where(F.col("count") <= PAIRED), "key").select("key", "fp", "node")
    other = few.select("key", F.col("fp").alias("fp2"), F.col("node").alias("node2"))
    apart = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2")))
    pairs = (few.join(other, "key").where((F.col("node") > F.col("node2")) & (apart <= max_bits))
             .select(F.col("node").alias("a"), F.col("node2").alias("b")))
    many = keys.join(sizes.where(F.col("count") > PAIRED), "key", "left_semi").select("fp", "node").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.expr(f"shiftleft(1L, {k})") for k in range(64)))
    near = many.select("fp", "node", F.explode(flips).alias("flip")).select(
        F.col("fp").bitwiseXOR(F.col("flip")).alias("near"), "node")
    if max_bits == 1:
        met = near.join(many.select(F.col("fp").alias("near"), F.col("node").alias("b")), "near")
        return pairs.union(met.select(F.col("node").alias("a"), "b"))
    met = near.groupBy("near").agg(F.sort_array(F.collect_list("node")).alias("nodes")).where(F.size("nodes") > 1)
    return pairs.union(met.select(F.explode(F.slice("nodes", F.lit(2), F.size("nodes") - 1)).alias("a"),
                                  F.col("nodes")[0].alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row (id, fingerprint long, component_id) per row of ``docs``.

    ``component_id`` is the smallest id whose text is reachable over links of
    at most ``max_bits`` differing fingerprint bits. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows with a null id come back
    with a null component. An empty table gives an empty result.
    """
    prints = written(docs.select(F.col(id_col).cast("long").alias("id"),
                                 fingerprint_column(text_col, shingle_words).alias("fp")), "fingerprints")
    distinct = written(prints.where("id is not null").groupBy("fp").agg(F.min("id").alias("node")), "distinct-prints")
    joined = connected_components(fingerprint_links(distinct, max_bits))
    groups = written(distinct.join(joined, "node", "left")
                     .select("fp", F.coalesce("component", "node").alias("component")), "print-groups")
    found = prints.join(groups, "fp", "left")
    return found.select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"),
                        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each group of near-duplicates.

    Ids may repeat: texts are grouped row by row, and of rows with the same
    smallest id one stays. Rows with a null id stay. All columns are kept as
    they are.
    """
    number, kept = own_name("number"), own_name("kept")
    rows = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-texts")
    known = rows.where(F.col(id_col).isNotNull())
    groups = near_duplicates(known, shingle_words, max_bits, number, text_col).select(number, "component_id")
    least = (known.select(number, F.col(id_col).alias("id")).join(groups, number).groupBy("component_id")
             .agg(F.min(F.struct("id", number)).alias("least")).select(F.col(f"least.{number}").alias(kept)))
    return (rows.join(least, F.col(number) == F.col(kept), "left")
            .where(F.col(id_col).isNull() | F.col(kept).isNotNull()).drop(number, kept))
