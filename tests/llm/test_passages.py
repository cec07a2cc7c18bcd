"""Benchmark passages against brute force over all windows, on texts made up here."""

import random
from collections import Counter

from beatline.llm.decontamination import find_passages


def runs(words):
    return [tuple(words[k:k + 5]) for k in range(len(words) - 4)]


def best_window(text, item):
    """(similarity, -start) of the most similar window, over all starts."""
    own, known = runs(text), Counter(runs(item))
    size, best = sum(known.values()), (0.0, 0)
    for start in range(len(own)):
        window = Counter(own[start:start + size])
        common = sum((window & known).values())
        best = max(best, (common / (sum(window.values()) + size - common), -start))
    return best


def edited(rng, item):
    words = list(item)
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = ["new"] * rng.randrange(3)
    return words


def test_edited_passages_match_brute_force(spark):
    rng = random.Random(12)
    prose = lambda n, kinds: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    # some items have few different words, so that their shingles repeat
    items = [prose(rng.randrange(6, 90), rng.choice((3, 400))) for _ in range(25)]
    texts = [prose(rng.randrange(40), 400) + edited(rng, rng.choice(items)) + prose(rng.randrange(40), 400) for _ in range(150)]
    docs = spark.createDataFrame([(k, " \n".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, "\n" + " ".join(t) + "\t\n") for k, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.similarity, -r.start_word) for r in find_passages(docs, bench).collect()}
    expected = {(d, i): best_window(t, item) for d, t in enumerate(texts) for i, item in enumerate(items) if len(t) > 4 and len(item) > 4}
    expected = {k: v for k, v in expected.items() if v[0] >= 0.8}
    assert len(expected) > 60
    assert found == expected


def test_a_window_between_the_aligned_ones_is_found(spark):
    item = [f"w{k}" for k in range(59)]
    # first and last word changed, two words inserted in the middle
    text = ["x", *item[1:29], "new", "new", *item[29:-1], "y"]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(item[:20]))], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "\n" + " ".join(item))], "item_id long, text string")
    found = find_passages(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.similarity > 0.8) for r in found] == [(1, None, True)]
