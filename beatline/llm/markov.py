"""Text likelihood under a hidden Markov language model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.tables import own_name, written

#: Stands for the end of a text among the words; no word is empty.
END = b""
#: Distinct words a task counts before it passes its partial counts on.
COUNTED = 300_000
#: Training takes texts of up to this many tokens whole; longer ones are cut, with the state carried across the cuts.
WHOLE = 1 << 14
#: Tokens between two cuts of a long text.
STRETCH = 64
#: Tokens that training works on side by side, which bounds its memory.
TOKENS = 1 << 18
#: Tokens that wait, as symbols, for a call of the training step, so that texts of like length can go side by side.
WAITING = 1 << 20
#: Steps between two scalings of the state probabilities.
SCALED = 8


@dataclass
class HiddenMarkovModel:
    """Latent states with their own word frequencies.

    The most frequent words have their own symbols; all other words share the
    last one, and how likely each of them is within it follows from its count.
    """

    words: dict[bytes, int]
    counts: np.ndarray  # of each own symbol in the training texts; 0 for the last
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbols x states

    @property
    def rare(self) -> int:
        return len(self.words)

    def symbols(self, text: bytes | None) -> tuple[np.ndarray, list[bytes]]:
        """Symbols of a text with its end, and its words."""
        words = (text or b"").lower().split()
        words.append(END)
        return np.fromiter(map(self.words.get, words, repeat(self.rare)), np.int32, len(words)), words


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or b"").lower().split())
            counts[END] += 1
            if len(counts) > COUNTED:
                yield packed()
                counts = Counter()
    yield packed()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word binary, n) over all words and text ends of a single text column."""
    parts = texts.select(F.col(texts.columns[0]).cast("binary").alias("text"))
    return parts.mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Stretch(NamedTuple):
    """Symbols of a text, or of a part of it, with what the text around them says about its states."""

    symbols: np.ndarray
    before: np.ndarray | None  # state probabilities at the symbol before; None where a text starts
    after: np.ndarray  # how likely what follows is from each state at the last symbol, up to a factor


def stretches(model: HiddenMarkovModel, text: np.ndarray) -> Iterator[Stretch]:
    """A text as stretches that can be worked on apart, with the same expected counts as the uncut text.

    One matrix per stretch says how likely its symbols are from each state before it to each state at its end. The
    matrices of all stretches are computed side by side; chained, they give the states at every cut.
    """
    states = len(model.start)
    if len(text) <= WHOLE:
        yield Stretch(text, None, np.ones(states))
        return
    parts = [text[k:k + STRETCH] for k in range(0, len(text), STRETCH)]
    across = np.tile(np.eye(states), (len(parts), 1, 1))
    for t in range(STRETCH):
        symbols = text[t::STRETCH]  # the last stretch can be shorter
        now = across[:len(symbols)]
        if t:
            now = (now.reshape(-1, states) @ model.moves).reshape(now.shape)
        now = now * model.emits[symbols][:, None]
        across[:len(symbols)] = now if t % SCALED else now / now.sum((1, 2), keepdims=True)
    before, after, expected = [None], [np.ones(states)], model.start
    for part in across[:-1]:
        before.append(_shares(expected @ part))
        expected = before[-1] @ model.moves
    for part in across[:0:-1]:
        after.append(_shares(model.moves @ (part @ after[-1])))
    across = now = part = None  # not needed while the stretches are worked on
    yield from map(Stretch, parts, before, reversed(after))


def expected_counts(model: HiddenMarkovModel, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One Baum-Welch expectation step: (starts, moves, emissions) expected in the given symbol sequences."""
    totals = tuple(np.zeros_like(x) for x in (model.start, model.moves, model.emits))
    waiting, size = [], 0

    def add() -> None:
        for total, found in zip(totals, _expected_side_by_side(model, waiting), strict=True):
            total += found

    for text in sorted(texts, key=len):
        for part in stretches(model, text):
            waiting.append(part)
            size += len(part.symbols)
            if size >= TOKENS:
                add()
                waiting, size = [], 0
    if waiting:
        add()
    return totals


def _expected_side_by_side(model: HiddenMarkovModel, parts: list[Stretch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of stretches that all advance by one symbol a step; each array has a row per step and stretch."""
    parts = sorted(parts, key=lambda part: -len(part.symbols))
    states, sizes = len(model.start), np.array([len(part.symbols) for part in parts])
    active = np.searchsorted(-sizes, -np.arange(sizes[0]))  # how many stretches are longer than t
    ends = np.cumsum(active)
    steps = [slice(end - n, end) for end, n in zip(ends.tolist(), active.tolist(), strict=True)]
    step = np.repeat(np.arange(len(active)), active)
    place = np.arange(len(step)) - (ends - active)[step]
    symbols = np.concatenate([part.symbols for part in parts])[(np.cumsum(sizes) - sizes)[place] + step]

    opens = np.array([part.before is None for part in parts])
    before = np.array([np.zeros(states) if part.before is None else part.before for part in parts])
    after = np.array([part.after for part in parts])
    likely = np.take(model.emits, symbols, 0)
    forward = np.empty_like(likely)
    expected = np.where(opens[:, None], model.start, before @ model.moves)
    for t, rows in enumerate(steps):
        now = forward[rows]
        if t:
            np.matmul(forward[steps[t - 1]][:len(now)], model.moves, out=now)
        else:
            now[:] = expected
        now *= likely[rows]
        if t % SCALED == 0:
            scale = now.sum(1, keepdims=True)
            now /= scale
            likely[rows] /= scale

    last = forward[(ends - active)[sizes - 1] + np.arange(len(parts))]
    backward = after / (last * after).sum(1, keepdims=True)
    moves, back = np.zeros_like(model.moves), np.ascontiguousarray(model.moves.T)
    for t in range(len(steps) - 1, -1, -1):
        now, ahead = forward[steps[t]], likely[steps[t]]
        behind = backward[:len(now)]
        now *= behind  # from here on, the shares of the states
        ahead *= behind
        moves += (forward[steps[t - 1]][:len(now)] if t else before).T @ ahead
        np.matmul(ahead, back, out=behind)
    cells = symbols[:, None] * states + np.arange(states)
    emits = np.bincount(cells.ravel(), forward.ravel(), model.emits.size).reshape(model.emits.shape)
    return forward[:len(parts)][opens].sum(0), moves * model.moves, emits


def coded(model: HiddenMarkovModel, texts: DataFrame) -> DataFrame:
    """``texts`` with 32-bit ``symbols`` and the ``others``, words without a symbol of their own, in place of ``text``.

    No later step needs to split the texts again.
    """
    sent, kept = texts.sparkSession.sparkContext.broadcast(model), texts.drop("text")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = sent.value
        for batch in batches:
            found, others = [], []
            for text in batch.column("text"):
                symbols, words = now.symbols(text.as_py())
                found.append(symbols.tobytes())
                others.append([words[k] for k in np.flatnonzero(symbols == now.rare).tolist()])
            rest = batch.drop_columns("text")
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(found, pa.binary()), pa.array(others, pa.list_(pa.binary()))],
                [*rest.schema.names, "symbols", "others"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in kept.schema]
    return texts.mapInArrow(code, ", ".join([*fields, "symbols binary", "others array<binary>"]))


def _expectation(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, totals, waiting, size = model.value, None, [], 0

        def add():
            found = expected_counts(now, waiting)
            return found if totals is None else tuple(a + b for a, b in zip(totals, found, strict=True))

        for batch in batches:
            for text in batch.column(0):
                waiting.append(np.frombuffer(text.as_py(), np.int32))
                size += len(waiting[-1])
                if size >= WAITING:
                    totals, waiting, size = add(), [], 0
        if waiting:
            totals = add()
        if totals is not None:
            starts, moves, emits = totals
            states = len(starts)
            rows = np.concatenate([emits, starts[None], moves])
            names = np.concatenate([np.arange(len(emits)), -1 - np.arange(states + 1)])
            used = rows.any(1)
            yield pa.RecordBatch.from_arrays([pa.array(names[used]), *(pa.array(rows[used, k]) for k in range(states))],
                                             ["row", *(f"s{k}" for k in range(states))])

    return step


def baum_welch(model: HiddenMarkovModel, texts: DataFrame) -> HiddenMarkovModel:
    """One pass over all ``texts`` (see ``coded``): expected counts add up by row across partitions."""
    states = len(model.start)
    sent = texts.sparkSession.sparkContext.broadcast(replace(model, words={}))  # the texts are coded already
    names = [f"s{k}" for k in range(states)]
    found = (texts.mapInArrow(_expectation(sent), "row long, " + ", ".join(f"{n} double" for n in names))
             .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    sent.unpersist()
    if found.empty:
        return model
    rows, values = found["row"].to_numpy(), found[names].to_numpy()
    emits, rest = np.zeros_like(model.emits), np.zeros((states + 1, states))
    emits[rows[rows >= 0]], rest[-1 - rows[rows < 0]] = values[rows >= 0], values[rows < 0]
    # a little of the overall frequency in every state keeps all words possible in all of them
    overall = (emits.sum(1) + 1) / (emits.sum() + len(emits))
    emits += overall[:, None] * 50
    return HiddenMarkovModel(model.words, model.counts, _shares(rest[0] + 0.1), _shares(rest[1:] + 0.1), _shares(emits.T).T)


def _shares(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def first_guess(head: list[tuple[bytes, int]], rare: int, states: int, seed: int = 0) -> HiddenMarkovModel:
    """Overall word frequencies, varied at random by state, and states that mostly stay."""
    counts = np.array([n for _, n in head] + [0], float)
    weights = np.append(counts[:-1], max(rare, 1)) + 1
    varied = weights[:, None] * np.random.default_rng(seed).gamma(2.0, size=(len(weights), states))
    moves = np.full((states, states), 0.1 / states) + np.eye(states) * 0.9
    return HiddenMarkovModel({w: k for k, (w, _) in enumerate(head)}, counts, np.full(states, 1 / states),
                             _shares(moves), _shares(varied.T).T)


def log_likelihoods(model: HiddenMarkovModel, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each symbol sequence by the scaled forward recursion, all texts side by side."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes, flat = np.array([len(texts[k]) for k in order]), np.concatenate([texts[k] for k in order])
    offsets, total = np.cumsum(sizes) - sizes, np.zeros(len(texts))
    active = np.searchsorted(-sizes, -np.arange(sizes[0]))
    state = np.broadcast_to(model.start, (len(texts), len(model.start)))
    for t, n in enumerate(active.tolist()):
        state = (state[:n] if t == 0 else state[:n] @ model.moves) * model.emits[flat[offsets[:n] + t]]
        scale = state.sum(1)
        state = state / scale[:, None]
        total[:n] += np.log10(scale)
    found = np.empty(len(texts))
    found[order] = total
    return found


def _scores(model, all_tokens: int, distinct: int):
    """Scores of coded texts as far as the model's own words go."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = model.value
        base = np.log10((now.counts + 1) / (all_tokens + distinct + 1))
        base[-1] = 0
        for batch in batches:
            texts = [np.frombuffer(text.as_py(), np.int32) for text in batch.column("symbols")]
            if texts:
                rest = batch.drop_columns("symbols")
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([np.count_nonzero(t != len(base) - 1) for t in texts], pa.int64()),
                     pa.array([base[t].sum() for t in texts]), pa.array(log_likelihoods(now, texts))],
                    [*rest.schema.names, "n", "known", "base", "score"])

    return score


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", states: int = 8,
                own_words: int = 50_000, warm_texts: int = 2_000, warm_passes: int = 8, passes: int = 8) -> DataFrame:
    """One row per document with its log10 probability under a model of the rows where ``learn`` holds.

    Tokens are words without ASCII white space, A-Z lower-cased, and one end.
    All training texts are counted and take part in each of ``passes`` passes of
    Baum-Welch, however many they are; ``warm_passes`` before them, on
    ``warm_texts`` texts, only find a good start. The ``own_words`` most frequent words have own emission
    probabilities, which bounds the model; the others are told apart by their
    counts, which are joined, never sent around whole.

    Columns: the id, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word frequencies alone, add-one
    smoothed) and ``score``. Null and empty texts are a single end. Repeated and
    null ids are scored row by row.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"),
                       F.col(text_col).cast("binary").alias("text"))
    training = rows.where("learned").select("text")
    counts = written(word_counts(training), "word-counts")
    tokens, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("n")).first())
    head = [(bytes(w), n) for w, n in counts.orderBy(F.desc("n"), "word").limit(own_words).collect()]
    rare_tokens, rare_distinct = tokens - sum(n for _, n in head), distinct - len(head)
    model, row = first_guess(head, rare_tokens, states), own_name("row")
    known = written(coded(model, rows).withColumn(row, F.monotonically_increasing_id()), "coded-texts")
    if head:
        every = known.where("learned")
        chosen = every.select("id", row).orderBy(F.xxhash64("id"), "id", row).limit(warm_texts).select(row)
        warm = written(every.join(F.broadcast(chosen), row, "left_semi").select("symbols"), "first-texts")
        for _ in range(warm_passes):
            model = baum_welch(model, warm)
        for _ in range(passes):
            model = baum_welch(model, every.select("symbols"))
    sent = spark.sparkContext.broadcast(replace(model, words={}))
    scored = known.select("id", "learned", row, "symbols").mapInArrow(
        _scores(sent, tokens, distinct), f"id {docs.schema[id_col].dataType.simpleString()}, learned boolean, {row} long, "
        "n long, known long, base double, score double")
    seen = F.coalesce("n", F.lit(0))
    rare = (known.select(row, F.explode("others").alias("word")).join(counts, "word", "left").groupBy(row)
            .agg(F.count("n").alias("rare_known"),
                 F.sum(F.log10((seen + 1) / F.lit(float(tokens + distinct + 1)))).alias("rare_base"),
                 F.sum(F.log10((seen + 1) / F.lit(float(rare_tokens + rare_distinct + 1)))).alias("rare_score")))
    zero = F.lit(0.0)
    return scored.join(rare, row, "left").select(
        F.col("id").alias(id_col), "learned", F.col("n").alias("n_tokens"),
        (F.when(F.lit(bool(head)), F.col("known")).otherwise(0) + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero)).alias("score"))
