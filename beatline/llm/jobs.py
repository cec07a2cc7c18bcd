"""Applies the corpus operators to the tables of a data folder.

Each function takes ``(spark, data_folder)`` and returns one row per document,
conversation or vector, with digests in place of long values where a result
only has to be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import (
    boilerplate, bpe, chat, conversations, decontamination, markov, quality, repeats, secrets, sharding, simhash, vectors,
)
from beatline.sources.readers import read_table

#: Texts scored at least this likely to be of good quality are kept.
GOOD = 0.3


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(of: int) -> F.Column:
    """A document's fold out of ``of``, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the decoded text."""
    _, _, round_trip = bpe.codec_columns(spark, tokenizer_file())
    return (read_table(spark, base_dir, "documents").select("doc_id", round_trip("text").alias("coded"))
            .select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("coded.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256")))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and similarity of the best window."""
    return decontamination.find_passages(read_table(spark, base_dir, "documents"),
                                         read_table(spark, base_dir, "benchmark")).drop("row")


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document under a model that learns from six of seven folds."""
    found = markov.score_texts(read_table(spark, base_dir, "documents"), fold(7) != 2)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and learned text back from the output, as digests."""
    made = chat.format_conversations(conversations).select(
        "*", chat.read_turns("formatted").alias("turns"), chat.learned_text("segments").alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals all documents into 24 contiguous shards of nearly equal bytes."""
    placed = sharding.byte_shards(read_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit(docs, read_table(spark, base_dir, "labels"), fold(5) != 0)
    return (docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality.score_column(spark, model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def remove_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sites share."""
    return boilerplate.drop_boilerplate(read_table(spark, base_dir, "documents"))


def group_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return vectors.similar_vectors(read_table(spark, base_dir, "embeddings"))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs of words it has, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    told = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                               F.lit("\n"))), "")
    return repeats.find_periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(told, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """All secrets of every document as text, with counts and a digest of those found by their form alone."""
    def told(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secrets.find_secrets(read_table(spark, base_dir, "documents")).withColumn(
        "formed", F.filter("spans", lambda s: s["kind"] != "literal"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(told("formed"), 256).alias("base_sha256"), told("spans").alias("spans"), number("literal"))


def repair_chats(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of each of the ``known`` conversations, also those without rows."""
    told, turns = conversations.repair_conversations(rows)
    key = F.struct("conv_id").alias("conv")
    texts = F.array_sort(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("told"))))
    digests = turns.groupBy(key).agg(F.sha2(F.array_join(F.transform(texts, lambda t: t["told"]), "\n"), 256).alias("digest"))
    counts = [c for c in told.columns if c not in ("conv_id", "audit")]
    found = (known.select(key).distinct().join(told.withColumn("conv", key).drop("conv_id"), "conv", "left")
             .join(digests, "conv", "left"))
    return found.select("conv.conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
