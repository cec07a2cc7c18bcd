"""Finds stretches of words that repeat periodically, such as a phrase said ten times in a row."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run is at least this many words long, and at least this many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Words whose suffixes are sorted together; a longer text is sorted by itself.
SORTED = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share at least ``least`` words with another one, sorted; and the words each shares with the next.

    Each text in ``words`` ends with a number that occurs nowhere else, and has
    numbers of its own for its words, so no suffix shares words with another
    text. Prefixes are ranked by 1, 2, 4, ... words; a suffix that is alone with
    its prefix takes part no longer.
    """
    def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the keys, and for each sorted key where its group of equal keys starts."""
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        new[1:] = np.diff(keys[order]) != 0
        return order, np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))

    order, start = groups(words)
    rank = np.empty(len(words), np.int64)
    rank[order] = start
    levels, width, alike = [rank], 1, None
    active = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    while len(active):
        if 2 * width > least and alike is None:  # these share more than half of what is asked for
            alike = active
        order, start = groups(rank[active] << 32 | rank[active + width])
        active, old = active[order], rank[active[order]]
        rank = rank.copy()
        rank[active] = old + start - np.searchsorted(old, old)
        levels.append(rank)
        width *= 2
        active = active[np.bincount(start, minlength=len(start))[start] > 1]
    if alike is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = alike[np.argsort(rank[alike])]
    a, b = places[:-1], places[1:]
    shared = np.zeros(len(places), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][a + shared[:-1]] == levels[k][b + shared[:-1]]
        shared[:-1] += same << k
    shared[shared < least] = 0
    return places, shared


def maximal_pairs(words: list[int], places: list[int], shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run, from the tree of intervals of suffixes that share words.

    The tree is built bottom up; each interval has the list of its occurrences
    in order, and each occurrence is of the class of the word to its left. Two
    occurrences of different classes that also differ in the next word are a
    maximal pair. If they lie no farther apart than a third of what they share
    and have none between them, then the words from the start of the first to
    the end of the second are a run, which reaches as far as it can, and the
    distance is its smallest period. The shorter list joins the longer one, so
    an occurrence moves at most log n times.
    """
    open_intervals: list[tuple[int, list[int]]] = []
    for place, ahead in zip(places, shared, strict=True):
        own = [place]
        while open_intervals and open_intervals[-1][0] >= ahead:
            depth, more = open_intervals.pop()
            if len(own) > len(more):
                own, more = more, own
            for p in own:
                insort(more, p)
            for p in own:
                k = bisect_left(more, p)
                for a, b in zip(more[max(k - 1, 0):k + 1], more[max(k, 1):k + 2]):
                    if ((LEAST_TIMES - 1) * (b - a) <= depth and depth + b - a >= LEAST_WORDS
                            and words[a - 1] != words[b - 1] and words[a + depth] != words[b + depth]):
                        yield a, depth + b - a, b - a
            own = more
        if ahead:
            open_intervals.append((ahead, own))


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as its words, by start and period."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    words, first = np.empty(int(ends[-1]) if texts else 0, np.int64), 0
    for text, end in zip(texts, ends.tolist(), strict=True):
        numbers = {w: k for k, w in enumerate(dict.fromkeys(text), first)}
        words[end - len(text) - 1:end - 1] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
        first += len(numbers)
        words[end - 1] = first  # the end of a text comes after all its words
        first += 1
    # a pair shares at least three periods, and with the period at least the least length
    least = min(max(LEAST_WORDS - d, (LEAST_TIMES - 1) * d) for d in range(1, LEAST_WORDS))
    places, shared = sorted_suffixes(words, least)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if shared.any():
        found = np.array(list(maximal_pairs(words.tolist(), places.tolist(), shared.tolist())), np.int64).reshape(-1, 3)
        for text, (start, length, period) in zip(np.searchsorted(ends, found[:, 0], "right").tolist(), found.tolist()):
            runs[text].append((start - (int(ends[text - 1]) if text else 0), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single blanks, with only the first period left of each run."""
    if not runs:
        return b" ".join(words)
    changes = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        changes[start + period] += 1
        changes[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(changes[:-1]) == 0)
    return b" ".join([words[k] for k in kept.tolist()])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts (n_words, runs, collapsed) in place of the text, some texts at a time."""
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def done(ids: pa.Array, block: list[list[bytes]]) -> pa.RecordBatch:
        runs = find_runs(block)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(map(len, block), pa.int64()),
             pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs], kind),
             pa.array(map(collapse, block, runs), pa.binary())], ["id", "n_words", "runs", "collapsed"])

    for batch in batches:
        block, size, first = [], 0, 0
        for k, text in enumerate(batch.column("text"), 1):
            block.append((text.as_py() or b"").split())
            size += len(block[-1])
            if size >= SORTED or k == len(batch):
                yield done(batch.column("id")[first:k], block)
                block, size, first = [], 0, k


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_words, runs, collapsed) per row of ``docs``.

    Words are what lies between ASCII white space, numbered from 0. A run is a
    stretch of at least LEAST_WORDS words and LEAST_TIMES times its smallest
    period (words that far apart are equal) which no neighbouring word extends.
    ``runs`` lists (start, length, period) by start, then period. ``collapsed``
    is the text without what repeats a run's first period, joined by single
    blanks.

    Null and empty texts have no words and no runs. Rows are looked at one by
    one, so ids may be null or repeat. A text is held in memory whole, with
    about 200 bytes a word. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(_found, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed binary")
    return found.select(F.col("id").alias(id_col), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed"))
