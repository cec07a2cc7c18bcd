"""Near-duplicate texts and vectors against brute force, on rows made up here."""

import random

import numpy as np
import pytest
import xxhash

from beatline.llm.components import connected_components
from beatline.llm.simhash import PAIRED, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from beatline.llm import vectors as vector_groups
from beatline.llm.vectors import similar_vectors


def groups(nodes, edges):
    """Smallest node reachable from each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)]
    edges = [*chain, *star, (7, 7), (200, 199), (201, 200), (201, 199), (201, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == groups({n for e in edges for n in e}, edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


TEXTS = [None, "", " \n\t ", "one", "One", "one two", "a b c d e f g", "A B c d e f g", "a b c d e f h",
         "é É ß " * 30, "word " * 150_000, *(" ".join(random.Random(k).choices("abcdefgh", k=60)) for k in range(40))]


def test_texts_match_brute_force(spark):
    rows = [(k, t, "x", "y") for k, t in enumerate(TEXTS)] + [(None, "one", "x", "y"), (60, TEXTS[20], "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component string")
    prints = {k: plain_fingerprint(t) for k, t, *_ in rows if k is not None}
    edges = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups(prints, edges)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint % 2 ** 64, r.component_id) == (prints[r.doc_id], expected[r.doc_id])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *expected.values()}


def test_repeated_ids_keep_one_row_of_each_group(spark):
    one, two = "a b c d e f g", "quite another text of some more words"
    docs = spark.createDataFrame([(1, one), (5, one), (5, two), (7, two), (9, "single"), (9, "single"), (9, "single")],
                                 "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_near_duplicates(docs).collect()) == [(1, one), (5, two), (9, "single")]


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_crowded_keys_lose_no_link(spark, bits):
    near = {0} | {1 << k for k in range(64)} | {3 << k for k in range(0, 60, 5)} | {7 << 20, 15 << 20}
    assert len(near) > 2 * PAIRED
    prints = sorted(near)
    rows = [(p - 2 ** 64 if p >= 2 ** 63 else p, k) for k, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(rows, "fp long, node long"), bits).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    true = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= bits]
    assert groups(range(len(prints)), links) == groups(range(len(prints)), true)


def test_empty_table_and_unknown_distance(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame([], "fp long, node long"), 3)
    assert fingerprint(None) == 0


@pytest.mark.parametrize("piece", [vector_groups.PIECE, 1000, 5])  # groups and buckets are cut into some, no or many blocks
def test_vectors_match_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(vector_groups, "PIECE", piece)
    monkeypatch.setattr(vector_groups, "STEP", 30)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 24))
    vectors = [(centres[k % 6] + rng.standard_normal(24) * 0.08).tolist() for k in range(700)]
    rows = [(k, v, k % 2 if k % 9 else None) for k, v in enumerate(vectors)]
    rows += [(700 + k, vectors[1], 1) for k in range(5)]  # exact copies
    rows += [(800, None, 1), (801, [], 1), (802, [0.0] * 24, 1), (803, [float("nan")] * 24, 1), (804, [None] * 24, 1),
             (805, [1.0, 2.0], 1), (806, [2.0, 4.0], 1), (None, vectors[1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    sound = [(i, np.float32(v).astype(float), y) for i, v, y in rows
             if i is not None and y is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    edges = [(i, j) for i, v, y in sound for j, w, z in sound
             if i < j and y == z and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98]
    expected = groups([i for i, *_ in rows if i is not None], edges)
    found = {r.vec_id: r for r in similar_vectors(table).collect()}
    assert len(found) == len(rows)
    assert found[None].component_id is None
    links = sum(r.n_links for r in found.values())
    assert 0.999 * 2 * len(edges) <= links <= 2 * len(edges)
    assert [found[i].component_id for i in expected] == list(expected.values())
    assert all(found[i].kept == (i == c) for i, c in expected.items())


def test_vectors_of_one_topic_without_links(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal(64) + rng.standard_normal((1500, 64)) * 0.27
    assert 0.92 < np.corrcoef(vectors).mean() < 0.94
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    assert similar_vectors(rows).where("n_links > 0 or not kept").count() == 0


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
