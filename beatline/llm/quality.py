"""A learned text classifier on averaged word and character n-gram vectors."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths in bytes of the character n-grams of a word, which is taken with one blank on each side.
NGRAMS = (2, 3, 4)
#: Stands for any word that repeats the one before it.
SAME = b"\x00same"
#: Words whose weight a worker remembers.
REMEMBERED = 400_000


def features(word: bytes, buckets: int) -> list[int]:
    """Hashed ids of a word and its character n-grams."""
    if word is SAME:
        return [crc32(SAME) % buckets]
    edged = b" " + word + b" "
    return [crc32(word, 1) % buckets] + [crc32(edged[k:k + n]) % buckets
                                         for n in NGRAMS for k in range(len(edged) - n + 1)]


def words_of(text: bytes | None) -> list[bytes]:
    words = (text or b"").split()
    return [SAME if a == b else b for a, b in zip([None, *words], words)]


@dataclass
class TextClassifier:
    """Probability of label 1 from the mean of all words' vectors."""

    vectors: np.ndarray  # buckets x dimensions
    outputs: np.ndarray  # dimensions x 2
    bias: np.ndarray

    def word_weights(self) -> WordWeights:
        return WordWeights(self.vectors @ (self.outputs[:, 1] - self.outputs[:, 0]), float(self.bias[1] - self.bias[0]))


class WordWeights(dict):
    """Word -> its share in the score. The softmax of two outputs needs only their difference, which adds up by word."""

    def __init__(self, by_bucket: np.ndarray, bias: float):
        super().__init__()
        self.by_bucket, self.bias = by_bucket.tolist(), bias

    def __missing__(self, word: bytes) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        found = features(word, len(self.by_bucket))
        weight = self[word] = sum(map(self.by_bucket.__getitem__, found)) / len(found)
        return weight

    def score(self, text: bytes | None) -> float:
        words = words_of(text)
        margin = self.bias + (sum(map(self.__getitem__, words)) / len(words) if words else 0.0)
        return 1 / (1 + np.exp(-margin))


def train(texts: list[bytes], labels: list[int], buckets: int = 1 << 16, dimensions: int = 8, steps: int = 400,
          rate: float = 0.5, batch: int = 32, seed: int = 0) -> TextClassifier:
    """Fits vectors and outputs by stochastic gradient descent on the cross-entropy.

    Every step draws as many texts of one label as of the other, so a rare
    label is learned as well, and few texts are trained on as long as many.
    """
    rng = np.random.default_rng(seed)
    model = TextClassifier(rng.uniform(-1, 1, (buckets, dimensions)) / dimensions, np.zeros((dimensions, 2)), np.zeros(2))
    rows = [_bag(t, buckets) for t in texts]
    target = np.eye(2)[np.asarray(labels, int)] if len(labels) else np.zeros((0, 2))
    kinds = [k for k in (np.flatnonzero(np.asarray(labels, int) == y) for y in (0, 1)) if len(k)]
    for done in range(steps if kinds else 0):
        chosen = np.concatenate([rng.choice(k, batch // len(kinds)) for k in kinds])
        step = rate * (1 - done / steps)
        means = np.stack([model.vectors[at].T @ share for at, share in (rows[i] for i in chosen)])
        logits = means @ model.outputs + model.bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = target[chosen] - odds / odds.sum(1, keepdims=True)
        back = error @ model.outputs.T
        model.outputs += step * means.T @ error
        model.bias += step * error.mean(0)
        for i, change in zip(chosen, back, strict=True):
            at, share = rows[i]
            model.vectors[at] += step * share[:, None] * change
    return model


def _bag(text: bytes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share of each in its mean vector."""
    words = Counter(words_of(text))
    at, share = [], []
    for word, n in words.items():
        found = features(word, buckets)
        at += found
        share += [n / len(found)] * len(found)
    places, where = np.unique(np.array(at, np.int64), return_inverse=True)
    return places, np.bincount(where, share, len(places)) / max(1, words.total())


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, label: str, most: int, id_col: str,
                    text_col: str) -> tuple[list[bytes], list[int]]:
    """Texts and labels of at most ``most`` rows, half of each label where there are enough.

    Rows are chosen by a hash of their id, so the choice does not depend on the data's order.
    """
    known = labels.where(learn & F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
    picked = [known.where(F.col(label) == k).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most // 2) for k in (0, 1)]
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .join(F.broadcast(picked[0].union(picked[1])), "id").orderBy("id").limit(2 * most).collect())
    return [bytes(r.text or b"") for r in rows], [r.label for r in rows]


def fit(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", most: int = 2_000,
        id_col: str = "doc_id", text_col: str = "text") -> TextClassifier:
    """A classifier of the rows of ``labels`` where ``learn`` holds, joined to their texts.

    Only ``most`` labelled rows are fetched. The bias is then moved from equal
    shares in training to the labels' shares in all rows to learn from.
    With labels of one kind only, or none, every text gets the same score.
    """
    texts, marks = labelled_sample(docs, labels, learn, label, most, id_col, text_col)
    model = train(texts, marks)
    shares = {r[0]: r[1] for r in labels.where(learn).groupBy(label).count().collect()}
    model.bias = model.bias + np.log([shares.get(k, 0) + 1 for k in (0, 1)])
    return model


def score_column(spark: SparkSession, model: TextClassifier, text: Column | str) -> Column:
    """Probability of label 1 for each whole text; null and empty texts get the score of no words."""
    sent = spark.sparkContext.broadcast(model.word_weights())

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        score = sent.value.score
        return pa.array((score(t.as_py()) for t in texts), pa.float64(), size=len(texts))

    return scored((F.col(text) if isinstance(text, str) else text).cast("binary"))
