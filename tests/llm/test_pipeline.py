"""The whole pipeline on documents with planted copies, shared lines and benchmark passages."""

import os

import corpus_pipeline

SHARED = "This line was made up for the test and is shared by many sites."


def test_planted_cases_are_caught(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    docs, labels, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels", "benchmark"))
    good = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id", "left_semi").where("lang = 'en' and n_chars > 1500")
    good = {r.doc_id: r for r in good.orderBy("doc_id").limit(30).collect()}
    item = benchmark.where("length(text) > 150").orderBy("item_id").first().text
    planted = []
    for n, r in enumerate(good.values()):
        planted.append((10_000 + n, r.text, "copy"))
        planted.append((20_000 + n, f"{r.text}\n{SHARED}\nOwn words of text {n}, which end it {n * 7} times.", "line"))
        planted.append((30_000 + n, f"{r.text[:700]} {item} {r.text[700:]}", "passage"))
    rows = spark.createDataFrame([(k, t, "en", f"site{k % 15}.example.com", len(t)) for k, t, _ in planted], docs.schema)
    base = os.path.join(scratch_dir, "data")
    docs.union(rows).write.parquet(f"{base}/documents.parquet")
    labels.write.parquet(f"{base}/labels.parquet")
    benchmark.write.parquet(f"{base}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, base).select("doc_id", "text", "decodes").collect()}
    assert all(r.decodes for r in found.values())
    assert not {k for k in found if k >= 30_000}
    assert not {k for k in found if 10_000 <= k < 20_000}
    # a good text stays, in its own row or in that of a near copy
    assert len({k % 10_000 for k in found if 20_000 <= k < 30_000} | {n for n, k in enumerate(good) if k in found}) > 20
    assert sum(SHARED in r.text for r in found.values()) <= 1
