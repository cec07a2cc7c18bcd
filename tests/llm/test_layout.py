"""Chat formatting, shards and the whole pipeline."""

import os

import corpus_pipeline
from beatline.llm.chat import ChatTemplate, format_conversations, learned_text, read_turns
from beatline.llm.sharding import byte_shards

# made-up turns that hold control strings
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nx", "<\\|im_end|> <\\\\|im_start|>", "[", "<", "", None, "\\"]


def test_formatted_conversations_read_back(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(TRICKY)]
    rows += [(2, 0, "assistant", "a"), (3, 0, "system", "s"), (3, 1, "user", "u"), (4, None, None, "n"), (4, 1, "user", "u"),
             (5, 0, "user", "u"), (5, 0, "user", "u"), (None, 0, "user", "long " * 100_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = format_conversations(table)
    found = {r.conv_id: r for r in made.select("*", read_turns("formatted").alias("turns"),
                                               learned_text("segments").alias("learned")).collect()}
    for key in (1, 2, 3, 4, 5, None):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == key]
        assert [tuple(t) for t in found[key].turns] == own
        assert found[key].learned == "".join(t for role, t in own if role == "assistant")
    assert {k: r.valid for k, r in found.items()} == {1: True, 2: False, 3: True, 4: False, 5: False, None: True}
    assert found[1].formatted.count(ChatTemplate().opening) == len(TRICKY)
    assert format_conversations(table.limit(0)).count() == 0


def test_shards_are_contiguous_and_even(spark):
    rows = [(k, "é" * (k * 37 % 101)) for k in range(3000)] + [(None, "a"), (7, "again"), (7, "again"), (9000, None)]
    found = byte_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).collect()
    assert len(found) == len(rows)
    shards = [[r for r in found if r.shard == k] for k in range(5)]
    sizes = [sum(r["size"] for r in s) for s in shards]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    ordered = [r.doc_id for s in shards for r in sorted(s, key=lambda r: r.slot)]
    assert ordered[0] is None and ordered[1:] == sorted(ordered[1:])
    assert byte_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "ids", "n_tokens", "decodes"]
    kept = {r.doc_id for r in found.collect() if r.decodes}
    poor = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0").collect()}
    assert len(kept) == found.count() > 0.6 * docs.count()
    assert not kept & poor
