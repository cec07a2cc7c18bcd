"""Finds passwords, tokens and keys in texts: by their form, and by the names that they are assigned to."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of finds, in the order in which finds of equal start are listed.
KINDS = ("assign", "access", "hex", "literal")
#: kind: (pattern, group that must be long enough, least characters of it)
FORMS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # shorter stretches can't match anyway, and are passed over faster like this
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: No ``assign`` without one of these.
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")

#: A name and the sign that gives it a value: =, :, :=, =>, or a type between : and =.
TARGET = re.compile(r"""(?<![\w$])["'`]?((?:[^\W\d]|\$)[\w$.-]*+)["'`]?[ \t]*+
    (?::[ \t]*+[\w.\[\]|]++[ \t]*+=(?![=~])|:=|=>|=(?![=~>])|:(?![:/=]))[ \t]*+""", re.VERBOSE)
QUOTED = re.compile(r'''(?:[A-Za-z]{1,2}(?=["']))?+(?:"""(.*?)"""|\'\'\'(.*?)\'\'\'|"((?:[^"\\\n]|\\.)*+)"
    |'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\]|\\.)*+)`)''', re.VERBOSE | re.DOTALL)
#: Another name as a value, also as ${NAME}; not a call or an index.
REFERENCE = re.compile(r"(?:\$\{?|\{\{\s*+)?((?:[^\W\d]|\$)[\w$.]*+)(?:\s*\}{1,2})?(?![\w(\[/@:+=-])")
#: A value without quotes, as configuration files have it; it ends where it would be a name with a value of its own.
BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>#=:]++=*+(?![(\[])""")
#: What joins the parts of a value; strings may also just follow one another.
JOINED = re.compile(r"""\s*+\+\s*+|[ \t]++(?=["'])""")

#: Words in names of secrets, with the weight of the name.
SENSITIVE = {"password": 1, "passwd": 1, "passphrase": 1, "pwd": 1, "pass": 0.8, "secret": 1, "token": 1, "apikey": 1,
             "credential": 1, "credentials": 1, "bearer": 0.8, "auth": 0.6, "key": 0.5, "salt": 0.5, "dsn": 0.5}
#: A key with one of these words before it weighs as much as a password.
KEY_OF = {"api", "access", "private", "secret", "signing", "encryption", "auth", "master", "account", "client"}
#: A name that ends in one of these only speaks of a secret.
ABOUT = {"hint", "length", "len", "name", "file", "path", "url", "uri", "endpoint", "field", "label", "type", "count", "id",
         "policy", "prompt", "regex", "pattern", "expires", "expiry", "ttl", "limit", "min", "max", "header", "env"}
#: Stands in for a secret.
PLACEHOLDER = re.compile(r"(?i)(.)\1*|<.*>|[${%].*|.*://[^@]*|(?:change.?me|your|example|none|null|true|false|todo|placeholder"
                         r"|redacted|dummy|insert|replace|test).*")
#: Bits from which a literal is as good as random, and the least product of both scores.
STRONG_BITS, LEAST_SCORE = 40, 0.5


def name_weight(name: str) -> float:
    """How likely it is, from 0 to 1, that what a name holds is secret."""
    words = [w.lower() for w in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    if not words or words[-1] in ABOUT:
        return 0
    keys = any(b == "key" and a in KEY_OF for a, b in zip(words, words[1:]))
    return 1 if keys else max(SENSITIVE.get(w, 0) for w in words)


def literal_weight(literal: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1: by its bits, and none for a placeholder or prose."""
    if len(literal) < 8 or re.search(r"\s", literal) or PLACEHOLDER.fullmatch(literal):
        return 0
    if not quoted and not (re.search(r"\d", literal) and re.search(r"[^\W\d]", literal)):
        return 0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1, bits / STRONG_BITS)


def _targets(text: str) -> Iterator[re.Match]:
    """Names with a sign after them, looked for only in lines that have such a sign."""
    end = -1
    for sign in re.finditer("[=:]", text):
        if sign.start() > end:
            start, end = text.rfind("\n", 0, sign.start()) + 1, text.find("\n", sign.start())
            end = len(text) if end < 0 else end
            yield from TARGET.finditer(text, start, end)


def named_literals(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of literals that reach a sensitive name, directly or through other names.

    Assignments are read in order. A name used as a value stands for what it was
    last given before. Each assignment then hands the weight of its name down
    to those it took its value from, last one first.
    """
    weights: list[float] = []
    literals: list[tuple[list[tuple[int, int]], bool]] = []
    sources: list[list[int]] = []
    latest: dict[str, int] = {}
    for target in _targets(text):
        at, taken, parts, quoted = target.end(), [], [], True
        while True:
            part = QUOTED.match(text, at)
            inner = part and REFERENCE.fullmatch(part[part.lastindex]) if part and part[part.lastindex][:1] in ("$", "{") else None
            name = inner or (None if part else REFERENCE.match(text, at))
            if name and (known := latest.get(name[1].strip("$").rpartition(".")[2])) is not None:
                taken.append(known)
                part = part or name
            elif part:
                parts.append(part.span(part.lastindex))
            elif at == target.end() and (part := BARE.match(text, at)):
                parts, quoted = [(at, at + len(part[0].rstrip(".!?")))], False
                break
            more = part and JOINED.match(text, part.end())
            if not more:
                break
            at = more.end()
        name = target[1].strip("$")
        weights.append(name_weight(name))
        sources.append(taken)
        literals.append((parts, quoted))
        latest[name.rpartition(".")[2]] = len(weights) - 1
    for own in range(len(weights) - 1, -1, -1):
        for source in sources[own]:
            weights[source] = max(weights[source], weights[own])
    for weight, (parts, quoted) in zip(weights, literals, strict=True):
        if weight and weight * literal_weight("".join(text[a:b] for a, b in parts), quoted) >= LEAST_SCORE:
            yield from parts


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all finds by start, then kind; literals only where no other find has them already."""
    lowered, spans = text.lower(), []
    for kind, (pattern, group, least) in FORMS.items():
        if kind != "assign" or any(k in lowered for k in KEYWORDS):
            spans += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    spans.sort()
    starts, reach = [s for s, _, _ in spans], []
    for _, _, end in spans:
        reach.append(max(end, reach[-1] if reach else 0))
    for start, end in named_literals(text):
        before = bisect_right(starts, start)
        if not before or reach[before - 1] < end:
            spans.append((start, KINDS.index("literal"), end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(set(spans))]


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(text.as_py() or "")]
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, spans) per row of ``docs``; a span is (kind, start, end) in characters, the end not included.

    ``assign``, ``access`` and ``hex`` are found by their form. ``literal`` is
    the value of an assignment in source code or configuration, at whatever
    distance from the name that tells it is secret: constants are followed
    from name to name. How secret the name and how random the value looks
    decide together.

    Null and empty texts have no spans. Rows are looked at one by one, so ids
    may be null or repeat. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(_scanned, f"id {rows.schema['id'].dataType.simpleString()}, "
                                      "spans array<struct<kind: string, start: long, end: long>>")
    return found.select(F.col("id").alias(id_col), "spans")
