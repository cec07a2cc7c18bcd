"""Encoding, scoring and filtering of texts, on rows made up here."""

import itertools
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatline.llm import boilerplate, bpe, decontamination, licenses, markov, quality

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  a  b ", "x" * 3000, "ab" * 90, "a<|endoftext|> b<|endoftext|>", "日本語 😀😀 1²½", "\r\n \t x \n y",
       "I'll 'S we've", "a\x00b\x1cc \x85d \xa0e", "word " * 60_000]


@pytest.fixture(scope="module")
def codec():
    with open(TOKENIZER, encoding="utf-8") as file:
        return bpe.ByteBPE(file.read())


def test_codec_equals_the_library(codec):
    known, rng = Tokenizer.from_file(TOKENIZER), random.Random(1)
    texts = ODD + ["".join(rng.choices("ab c\n\t é'’.,1中", k=rng.randrange(400))) for _ in range(400)]
    for text, packed in zip(texts, codec.encode(texts), strict=True):
        ids = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert codec.decode(packed) == known.decode(ids, skip_special_tokens=False)


def test_encoded_columns_round_trip(spark):
    encode, decode, round_trip = bpe.codec_columns(spark, TOKENIZER)
    rows = spark.createDataFrame([(t, "x") for t in [*ODD, None]], "text string, ids0 string")
    found = rows.select("text", encode("text").alias("ids")).select("text", "ids", decode("ids").alias("back")).collect()
    assert all(r.back == (r.text or "") for r in found)
    both = rows.select(round_trip("text").alias("coded")).select("coded.*").collect()
    assert [(r.ids, r.text) for r in both] == [(r.ids, r.back) for r in found]
    assert rows.limit(0).select(encode("text")).count() == 0


def test_forward_recursion_sums_over_all_state_paths():
    model = markov.first_guess([(b"", 3), (b"a", 5), (b"b", 2)], 4, 2, seed=5)
    for symbols in ([0], [1, 2, 0], [3, 1, 1, 2, 0]):
        paths = model.start * model.emits[symbols[0]]
        total = [((k,), p) for k, p in enumerate(paths)]
        for s in symbols[1:]:
            total = [((*path, k), p * model.moves[path[-1], k] * model.emits[s, k]) for path, p in total for k in (0, 1)]
        found = markov.log_likelihoods(model, [np.array(symbols), np.array([1, 0])])[0]
        assert found == pytest.approx(np.log10(sum(p for _, p in total)))


def test_training_never_lowers_the_likelihood():
    rng = np.random.default_rng(0)
    texts = [np.append(rng.integers(1, 4, 30) + 3 * (k % 2), 0).astype(np.int32) for k in range(60)]
    model = markov.first_guess([(bytes([k]), 9) for k in range(7)], 1, 2)
    last = -np.inf
    for _ in range(8):
        starts, moves, emits = markov.expected_counts(model, texts)
        assert emits.sum() == pytest.approx(sum(map(len, texts)))
        score = markov.log_likelihoods(model, texts).sum()
        assert score >= last - 1e-6
        last = score
        shares = lambda x: x / x.sum(-1, keepdims=True)
        model = markov.HiddenMarkovModel(model.words, model.counts, shares(starts), shares(moves + 1e-9), shares(emits.T).T)


@pytest.mark.parametrize(("whole", "stretch"), [(100, 4), (2, 1), (2, 3), (5, 4)])
def test_expected_counts_equal_those_over_all_paths(monkeypatch, whole, stretch):
    monkeypatch.setattr(markov, "WHOLE", whole)
    monkeypatch.setattr(markov, "STRETCH", stretch)
    monkeypatch.setattr(markov, "TOKENS", 6)
    model = markov.first_guess([(b"", 3), (b"a", 5), (b"b", 2)], 4, 2, seed=5)
    texts = [[1, 2, 3, 1, 1, 2, 3, 2, 0], [0], [3, 1, 0], [2, 2, 2, 1, 3, 0]]
    starts, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text in texts:
        paths = list(itertools.product(range(2), repeat=len(text)))
        likely = np.array([model.start[path[0]] * np.prod([model.emits[s, k] for s, k in zip(text, path, strict=True)])
                           * np.prod([model.moves[pair] for pair in itertools.pairwise(path)]) for path in paths])
        for path, share in zip(paths, likely / likely.sum(), strict=True):
            starts[path[0]] += share
            np.add.at(emits, (text, path), share)
            for pair in itertools.pairwise(path):
                moves[pair] += share
    found = markov.expected_counts(model, [np.array(text, np.int32) for text in texts])
    for ours, brute in zip(found, (starts, moves, emits), strict=True):
        np.testing.assert_allclose(ours, brute)


def test_one_very_long_text_needs_no_more_memory_than_many_short_ones():
    model = markov.first_guess([(b"%d" % k, 9) for k in range(50)], 1, 8)
    text = np.random.default_rng(1).integers(0, 50, 1_500_000).astype(np.int32)

    def peak(texts):
        tracemalloc.start()
        counts = markov.expected_counts(model, texts)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert counts[2].sum() == pytest.approx(len(text))
        return most

    assert peak([text]) < 1.5 * peak(np.split(text, 1_000))


def test_scores_of_all_rows(spark):
    rng = random.Random(2)
    kinds = (["the", "of", "and", "to", "sea"], ["der", "und", "die", "zu", "meer"])
    texts = [" ".join(rng.choices(kinds[k % 2], k=40)) for k in range(300)] + [None, "", "Unseen the", "the " * 30_000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "the")], "doc_id long, text string")
    found = markov.score_texts(docs, F.col("doc_id") < 240, own_words=6, warm_texts=60, warm_passes=4).collect()
    counts = Counter(w for t in texts[:240] for w in [*t.split(), ""])
    tokens, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts) + 1
    for r in found:
        words = [*(("the" if r.doc_id is None else texts[r.doc_id]) or "").lower().split(), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), tokens)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (tokens + distinct + 1)) for w in words))
    held = [r for r in found if r.doc_id is not None and 240 <= r.doc_id < 300]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)
    assert markov.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_training_passes_see_all_texts(spark, monkeypatch):
    seen, one_pass = [], markov.baum_welch
    monkeypatch.setattr(markov, "baum_welch", lambda model, texts: seen.append(texts.count()) or one_pass(model, texts))
    docs = spark.createDataFrame([(k, f"a b{k % 7} c") for k in range(50)], "doc_id long, text string")
    markov.score_texts(docs, F.lit(True), warm_texts=5, warm_passes=1)
    assert seen == [5] + [50] * 8


def test_quality_is_learned_and_holds_on_new_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["an", "the", "ri", "so", "el"], k=2))
    good = [" ".join(word() for _ in range(50)) for _ in range(150)]
    poor = [" ".join(word() + "$$" for _ in range(50)) for _ in range(75)] + [" ".join([word()] * 50) for _ in range(75)]
    rows = [(k, t, int(k < 150)) for k, t in enumerate(good + poor)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels, F.col("doc_id") % 3 != 0)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.score_column(spark, model, "text")).collect()}
    right = [(scores[k] >= 0.5) == y for k, _, y in rows if k % 3 == 0]
    assert np.mean(right) > 0.95
    assert 0 <= scores[900] == scores[901] <= 1
    assert quality.fit(docs, labels.limit(0), F.lit(True)).word_weights().score(b"a b") == 0.5


def test_shared_lines_keep_their_first_copy(spark):
    rows = [(k, f"own {k}\n shared \n\nother {k}\nshared", f"s{k % 12}", k) for k in range(40)]
    rows += [(50, None, "s1", 1), (51, "", "s2", 2), (52, "shared", None, 3), (None, "rare\nshared", "s3", 4)]
    rows += [(60 + k, "near the limit", f"s{k % 9}", 5) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, at int")
    found = {r.doc_id: r for r in boilerplate.drop_boilerplate(docs).collect()}
    assert len(found) == len(rows)
    assert found[0].text == "own 0\n shared \n\nother 0"
    assert all(found[k].text == f"own {k}\n\nother {k}" and found[k].lines_removed == 2 for k in range(1, 40))
    assert (found[50].text, found[51].text, found[52].text, found[None].text) == (None, "", "", "rare")
    assert all(found[60 + k].text == "near the limit" for k in range(30))
    assert boilerplate.drop_boilerplate(docs.limit(0)).count() == 0


def test_passages_are_found_where_they_are(spark):
    rng = random.Random(6)
    prose = lambda n: [rng.choice("kalo mira sent ovu tri pesk".split()) + str(rng.randrange(500)) for _ in range(n)]
    items = [prose(n) for n in (12, 30, 30, 58)]
    changed = items[1][:15] + ["new"] + items[1][16:]
    texts = [prose(80) + items[0] + prose(9), items[1], prose(5) + changed, [w.upper() for w in items[3]], items[2][:15],
             prose(300), items[0][:3], prose(20_000) + items[3]]
    rows = [(k, "\n ".join(t), 1, "x") for k, t in enumerate(texts)] + [(None, None, 1, "x"), (20, "", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, length string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(9, None), (10, "a b"), (None, "")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_passages(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (3, 3), (7, 3)}
    assert (found[0, 0].start_word, found[0, 0].similarity, found[7, 3].start_word) == (80, 1.0, 20_000)
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, 2, 4, 5, 6, 20}
    assert decontamination.find_passages(docs, bench.limit(0)).count() == 0
    assert decontamination.find_passages(docs.limit(0), bench).count() == 0


def test_licences_are_read_or_inherited(spark):
    prose = "mit der version of this work " * 30
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", prose), ("a/b/y.py", "# licensed under the "
            "Apache License, version 2.0\n" + prose), ("a/b/c/COPYING", "no notice"), ("a/b/c/z.py", None), ("d/x.py", ""),
            ("top.py", prose + "\nAll rights reserved."), (None, "text"), ("e/license.txt", prose), ("ab/x.py", prose)]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, folder int")
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a/LICENSE"), "a/b/y.py": ("Apache-2.0", None),
                     "a/b/c/COPYING": ("MIT", "a/LICENSE"), "a/b/c/z.py": ("MIT", "a/LICENSE"), "d/x.py": (None, None),
                     "top.py": ("all-rights-reserved", None), None: (None, None), "e/license.txt": (None, None),
                     "ab/x.py": (None, None)}
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_whole_licences_and_wrapped_headers_are_found(spark):
    folder = licenses.TEXTS
    text = {n: (folder / f"{n}.txt").read_text("utf-8") for n in ("MIT", "BSD-3-Clause", "GPL-3.0", "Apache-2.0", "Apache-2.0.header")}
    # the holder and the code are made up for the test
    holder = "Copyright (c) 2019, Ada Example\nAll rights reserved.\n\n"
    affero = text["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)
    code = "import os\n" + "\n".join(f"value_{k} = os.path.join('a', 'b{k}')" for k in range(200))
    rows = {"mit/LICENSE": (holder + text["MIT"], "MIT"), "bsd/LICENSE": (holder + text["BSD-3-Clause"], "BSD-3-Clause"),
            "gpl/COPYING": (text["GPL-3.0"], "GPL-3.0"), "agpl/COPYING": (affero, "AGPL-3.0"),
            "apache/LICENSE": (text["Apache-2.0"].split("APPENDIX")[0], "Apache-2.0"), "bsd/x.py": (code, "BSD-3-Clause"),
            "a.py": ("\n".join("# " + x for x in (holder + text["Apache-2.0.header"]).splitlines()) + "\n" + code, "Apache-2.0"),
            "b.c": ("/* This work is licensed under the GNU General\n * Public License, version 3. */\n" + code, "GPL-3.0"),
            "c.py": (holder + code, "all-rights-reserved")}
    files = spark.createDataFrame([(p, t) for p, (t, _) in rows.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(files).collect()} == {p: name for p, (_, name) in rows.items()}


def test_licences_among_long_notes_are_found(spark):
    text = {f.stem: f.read_text("utf-8") for f in licenses.TEXTS.glob("*.txt")}
    # the notes are made up for the test
    notes = "\n\n".join(f"Note {k}: the parser of release {k} has been changed, see ticket {k * 37} for the details\nand the plans of "
                        f"module m{k} with all of its users." for k in range(60))
    rows = {f"{name}/LICENSE": (f"{notes}\n{own}\n\n{notes}", name) for name, own in text.items() if ".header" not in name}
    rows["cut/LICENSE"] = (text["Apache-2.0"].split("APPENDIX")[0] + notes, "Apache-2.0")
    rows["two/LICENSE"] = (text["Zlib"] + "\n" + text["GPL-2.0"] + notes, ("Zlib", "GPL-2.0"))
    rows["cut/src/x.py"] = (notes, "Apache-2.0")
    files = spark.createDataFrame([(p, t, 1, 2, 3) for p, (t, _) in rows.items()], "path string, text string, folder int, row int, score int")
    found = licenses.scan_licenses(files, carry=("folder", "row", "score"))
    assert found.columns == ["path", "folder", "row", "license", "score", "inherited_from"]
    found = {r.path: r.license for r in found.collect()}
    assert found.pop("two/LICENSE") in rows.pop("two/LICENSE")[1]
    assert found == {p: name for p, (_, name) in rows.items()}


def plain_score(passage, own, texts):
    """Cosine of two sets of terms, each weighted by how few of the texts have it."""
    known = [licenses.terms(t) for t in texts]
    weight = lambda t: np.log((1 + len(known)) / (1 + sum(t in k for k in known))) + 1
    power = lambda ts: sum(weight(t) ** 2 for t in ts)
    return power(passage & own) / np.sqrt(power(passage) * power(own))


def test_passages_of_licences_match_brute_force(spark):
    rng = random.Random(21)
    word = lambda: f"t{rng.randrange(60)}"
    texts = [(f"L{k}", "\n".join(" ".join(["license", *(word() for _ in range(6))]) for _ in range(rng.randrange(2, 6)))) for k in range(4)]
    files = ["\n".join([*(f"x{rng.randrange(999)} y{rng.randrange(999)}" for _ in range(rng.randrange(5))), rng.choice(texts)[1],
                        *(f"z{rng.randrange(999)} {word()}" for _ in range(rng.randrange(5)))]) for _ in range(40)]
    found = {r["row"]: r.whole for r in licenses.match_texts(
        spark.createDataFrame(list(enumerate(files)), "row long, text string"), texts, 0.75).collect()}
    for k, text in enumerate(files):
        lines = text.split("\n")
        spans = [licenses.terms("\n".join(lines[a:b])) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)]
        score = lambda span, own: plain_score(span, licenses.terms(own), [t for _, t in texts])
        whole = max((round(score(licenses.terms(text), own), 9), name) for name, own in texts)
        best = max((round(score(span, own), 9), name) for span in spans for name, own in texts)
        assert found[k].license == (whole if whole[0] >= 0.75 else best)[1]
        assert found[k].score == pytest.approx((whole if whole[0] >= 0.75 else best)[0], abs=0.02)


def test_repeated_rows_with_a_passage_are_found(spark):
    item = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(1, item), (1, item), (1, item), (2, "other")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.find_passages(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(1, 7, 1.0)]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()] == [2]


def test_passages_are_found_without_an_id(spark):
    item = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(None, item), (None, "other"), (2, "other")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.find_passages(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(None, 7, 1.0)]
    assert [r.text for r in decontamination.drop_contaminated(docs, bench).collect()] == ["other", "other"]
