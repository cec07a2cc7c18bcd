"""Prepares the documents of a data folder for training, stage by stage.

Each stage reads what the one before it wrote: poor texts go, lines shared
across sites are reduced to one copy, one document of each group of
near-duplicates stays, documents with benchmark passages go, and the rest is
encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import boilerplate, bpe, decontamination, quality, simhash
from beatline.llm.jobs import GOOD, tokenizer_file
from beatline.llm.tables import own_name, written
from beatline.sources.readers import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a classifier, learned from the labelled ones, finds poor."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    score = own_name("score")
    return docs.withColumn(score, quality.score_column(spark, model, "text")).where(F.col(score) >= GOOD).drop(score)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one copy of each line that ten or more sites share; ``n_chars`` follows the text."""
    changed = boilerplate.drop_boilerplate(docs).withColumn(
        "n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType))
        .otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token ids and checks that they decode to the text they came from."""
    _, _, round_trip = bpe.codec_columns(spark, tokenizer_file())
    coded = own_name("coded")
    return (docs.withColumn(coded, round_trip("text")).withColumn("ids", F.col(f"{coded}.ids"))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
            .withColumn("decodes", F.col(f"{coded}.text") == F.coalesce("text", F.lit(""))).drop(coded))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
