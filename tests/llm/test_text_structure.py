"""Repeats, secrets and turn order against brute force, on rows made up here."""

import heapq
import random
import re

from beatline.llm.conversations import NEXT, ROLES, cheapest_edits, repair_conversations
from beatline.llm.repeats import collapse, find_periodic_runs, find_runs
from beatline.llm.secrets import find_secrets, find_spans


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            start = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            length = k + q - start
            smaller = any(all(words[start + i] == words[start + i + d] for i in range(length - d)) for d in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            k += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng, texts = random.Random(0), []
    for k in range(1500):
        words = [c.encode() for c in rng.choices(rng.choice(["a", "ab", "abc", "abcdefgh"]), k=rng.randrange(50))]
        period = rng.randrange(1, 8)
        texts.append(words + (words[:period] * 12)[:rng.randrange(60)] + words[:4] if k % 2 else words)
    found = find_runs(texts)
    assert found == [plain_runs(t) for t in texts]
    assert sum(map(len, found)) > 500
    for words, runs in zip(texts, found, strict=True):
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert collapse(words, runs) == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_of_all_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "so " * 60_000 + "end"), (5, "a b\ta b\na b a b c"), (5, "a b\ta b\na b a b c"),
            (None, "one two three")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()))
    assert found == [(0, 3, [], "one two three"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""),
                     (4, 60_001, [(0, 60_000, 1)], "so end"), *[(5, 9, [(0, 8, 2)], "a b c")] * 2]
    assert find_periodic_runs(docs.limit(0)).count() == 0


# source code made up for the test; none of its secrets is real
CODE = '''
DEFAULT = "hunter2-Blue7"
alias = DEFAULT
db.password = alias
part = "Zx81" + "qQ9!kkd0"
clientSecret = part
{"secretKey": "b9!fjwQ0sda", "greeting": "Hello-World12"}
DB_PASS=s3cr3t!Pw9
PRIVATE_KEY=${DEFAULT}
if password == "notassigned1": pass
password: str = os.environ["SOME_PASSWORD_1"]
password_hint = "my-first-dog-99"
api_pwd = "change-me-please"
The password: something you know.
'''


def test_secrets_are_followed_from_name_to_name():
    assert [CODE[a:b] for kind, a, b in find_spans(CODE)] == ["hunter2-Blue7", "Zx81", "qQ9!kkd0", "b9!fjwQ0sda", "s3cr3t!Pw9"]


def test_forms_match_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["token", "Secret", "api_key", "apikey", "PASSWORD", '"', "'", " ", ":", "=", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef",
             "deadbeef", "x-y/z+1234567", "\n", "é", "ſecret", ".", "0a1b2c3d4e5f"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)] + [None, "", "x=" * 50_000, "a" * 400_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "token=0123456789abc", "x")],
                                 "doc_id long, text string, spans string")
    forms = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    for k, text in enumerate(texts):
        plain = sorted((m.start(), n, kind, m.end()) for n, (kind, (pattern, group, least)) in enumerate(forms.items())
                       for m in re.finditer(pattern, text or "", re.ASCII | (re.I if kind == "assign" else 0)) if len(m[group]) >= least)
        assert [s for s in found[k] if s[0] != "literal"] == [(kind, a, b) for a, _, kind, b in plain]
    assert found[None] == [("assign", 0, 19)]
    assert find_secrets(docs.limit(0)).count() == 0


def plain_edits(symbols):
    """Searches all ways by cost, then letters."""
    ways, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, at, state = heapq.heappop(ways)
        if at > len(symbols):
            return cost, letters
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(symbols) and state in (0, 3):
            heapq.heappush(ways, (cost, letters, at + 1, state))
        known = [(kind, NEXT[kind, state]) for kind in ROLES if (kind, state) in NEXT]
        for kind, new in known:
            if kind != "s":
                heapq.heappush(ways, (cost + 5, letters + "I", at, new))
        if at < len(symbols):
            heapq.heappush(ways, (cost + 2, letters + "D", at + 1, state))
            own, more = symbols[at], 5 * symbols[at].isupper()
            for kind, new in known if own != "x" else ():
                if kind == own.lower():
                    heapq.heappush(ways, (cost + more, letters + "K", at + 1, new))
                if kind != "s":
                    heapq.heappush(ways, (cost + more + 1, letters + "R", at + 1, new))


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = "".join(rng.choice("suaoSUAOxuaua") * rng.choice((1, 1, 1, 2, 5)) for _ in range(rng.randrange(7)))
        assert cheapest_edits(symbols)[:2] == plain_edits(symbols)


def test_conversations_are_repaired(spark):
    # turns made up for the test, with faults
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 4, "assistant", "So it is."),
            (2, None, "system", "Be kind."), (2, 0, "user", "A?"), (2, 0, "user", "A?"), (2, 2, "assistant", " "), (2, 3, "tool", "B."),
            (3, 1, None, None), (3, 1, "user", ""), (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
            *((4, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(2000))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    told, turns = repair_conversations(table)
    assert {r.conv_id: tuple(r)[1:] for r in told.where("conv_id is null or conv_id < 4").collect()} == {
        1: (2, 0, 0, 0, 1, 2, "KDK"), 2: (1, 1, 1, 0, 2, 5, "KKDDR"), 3: (0, 2, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    found = {}
    for r in turns.orderBy("place").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found.pop(4) == [(r[2], r[3]) for r in rows if r[0] == 4]
    assert found[None] == [("user", "No id."), ("assistant", "None.")]
    assert found[2] == [("system", "Be kind."), ("user", "A?"), ("assistant", "B.")]
    told, turns = repair_conversations(table.limit(0))
    assert told.count() == turns.count() == 0
