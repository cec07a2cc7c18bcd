"""Finds the licence of each file of a tree: its own notice, or that of the nearest folder above."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.tables import once, row_key, written

#: Licence notices by name, as files state them in one line.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "All rights reserved.",
}
#: Counts only where no licence is found, as many licence texts contain this notice too.
RESERVED = "all-rights-reserved"
#: Whole licence texts (NAME.txt) and the standard headers of source files (NAME.header.txt).
TEXTS = Path(__file__).with_name("license_texts")
#: Texts that share nearly all words with a template are told apart by their title: (template, title, licence).
RELATIVES = (
    ("GPL-3.0", r"affero\s+general\s+public\s+license\s+version\s+3", "AGPL-3.0"),
    *(("CC-BY-SA-4.0", rf"attribution{title}\s+4\.0\s+international", f"CC-BY{name}-4.0") for title, name in (
        ("", ""), ("-noncommercial", "-NC"), ("-noderivatives", "-ND"), ("-noncommercial-sharealike", "-NC-SA"),
        ("-noncommercial-noderivatives", "-NC-ND"))),
)
#: Every licence text and header has one of these; other files are only compared line by line.
LEGAL = r"(?i)licen[cs]e|permission|redistribut|warrant|copyright"
#: Lines that only name the holder of the rights.
HOLDER = r"(?im)^(?!.*(?:licen|permi|redistr)).*(?:copyright\s*(?:\(c\)|©|[0-9<])|©|all rights reserved).*$"
#: Comment marks at the start of a line.
MARK = r"[ \t]*(?:#+|/{2,}|\*+|-{2,}|;+|%+)"
#: Names of files that state the licence of their folder.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"


def terms(text: str) -> set[str]:
    return {w.strip(".-") for w in re.split(r"[^\w.-]+", text.lower())} - {""}


def _terms(text: Column) -> Column:
    """The same terms as a column: distinct lower-cased words without marks around them."""
    words = F.transform(F.split(F.lower(text), r"(?U)[^\w.-]+"), lambda w: F.btrim(w, F.lit(".-")))
    return F.array_distinct(F.filter(words, lambda w: w != ""))


class NoticeMatcher:
    """Sparse TF-IDF cosine between a line and one of several notices.

    Every term counts once in a line. Its weight is its inverse frequency over
    the notices; terms that no notice has weigh most.
    """

    def __init__(self, notices: dict[str, str], name: str, least: float):
        known = {k: terms(v) for k, v in notices.items()}
        seen = Counter(t for own in known.values() for t in own)
        self.power = {t: (math.log((1 + len(notices)) / (1 + n)) + 1) ** 2 for t, n in sorted(seen.items())}
        self.unknown = (math.log(1 + len(notices)) + 1) ** 2
        self.name, self.own, self.least = name, sorted(known[name]), least
        self.total = sum(self.power[t] for t in self.own)

    def may_match(self, text: Column) -> Column:
        """Cheap test that every text with a matching line passes: it has enough of the notice's terms."""
        return once(lambda lowered: self._sum(lambda t: F.contains(lowered, F.lit(t)), self.own)
                    >= self.total * (self.least ** 2 - 1e-9), F.lower(text))

    def _sum(self, has, some) -> Column:
        parts = [F.when(has(t), self.power[t]).otherwise(0.0) for t in some]
        return sum(parts[1:], parts[0])

    def score(self, line: Column) -> Column:
        """A struct (rank, score, license); null below the least cosine."""
        def compared(found: Column) -> Column:
            has = lambda t: F.array_contains(found, t)
            known = F.size(F.array_intersect(found, F.array(*map(F.lit, self.power))))
            norm = self._sum(has, self.power) + (F.size(found) - known) * self.unknown
            score = F.round(self._sum(has, self.own) / F.sqrt(norm * self.total), 9)
            return F.when(score >= self.least, F.struct(F.lit(0).alias("rank"), score.alias("score"), F.lit(self.name).alias("license")))

        return once(compared, _terms(line))


def license_texts() -> list[tuple[str, str]]:
    """(licence, text) of all whole texts and headers."""
    return [(f.stem.removesuffix(".header"), f.read_text("utf-8")) for f in sorted(TEXTS.glob("*.txt"))]


def _lines(text: Column) -> Column:
    """The lines of a text without comment marks and holders."""
    for pattern, new in ((r"\r", ""), (HOLDER, ""), (r"/\*+|\*+/|<!--|-->|\"{3}|'{3}", "\n"), (rf"(?m)^{MARK}[ \t]*", "")):
        text = F.regexp_replace(text, pattern, new)
    return F.split(text, "\n")


def _score(common: Column | str, own: Column | str, norm: Column | str) -> Column:
    """Cosine, given the squared weights of the terms in common, of the template's and of the passage's terms."""
    return F.round(F.col(common) / F.sqrt(F.col(own) * F.col(norm)), 9)


def match_texts(files: DataFrame, texts: list[tuple[str, str]], least: float) -> DataFrame:
    """(row, whole: struct of rank, score, license) for each of ``files`` (row, text) with a passage like one of ``texts``.

    A match of the whole file has rank 2 and goes before those of passages. The
    measure is that of ``NoticeMatcher``.

    First, the terms of whole files tell which templates a file could hold.
    Then a template's passage is found: terms of the template count for a line,
    others against it, and the consecutive lines with the greatest sum are the
    passage, wherever they start and however many they are. Last, the passage
    is compared with the template.
    """
    templates = [(name, terms(re.sub(HOLDER, "", text))) for name, text in texts]
    seen = Counter(t for _, own in templates for t in own)
    power = {t: (math.log((1 + len(templates)) / (1 + n)) + 1) ** 2 for t, n in seen.items()}
    unknown = (math.log(1 + len(templates)) + 1) ** 2
    spark = files.sparkSession
    weights = F.broadcast(spark.createDataFrame(list(power.items()), "term string, power double"))
    members = F.broadcast(spark.createDataFrame([(k, t) for k, (_, own) in enumerate(templates) for t in own],
                                                "template int, term string"))
    names = F.broadcast(spark.createDataFrame([(k, name, sum(power[t] for t in sorted(own))) for k, (name, own) in enumerate(templates)],
                                              "template int, license string, own double"))
    # few files, looked at several times
    legal = written(files.where(F.col("text").rlike(LEGAL)).dropDuplicates(["row"]), "legal-files").select(
        "row", _lines(F.col("text")).alias("lines"))

    whole = (legal.select("row", _terms(F.array_join("lines", "\n")).alias("terms"))
             .select("row", F.size("terms").alias("size"), F.explode("terms").alias("term")).join(weights, "term"))
    norms = whole.groupBy("row", "size").agg((F.sum("power") + (F.col("size") - F.count("power")) * unknown).alias("norm"))
    held = whole.join(members, "term").groupBy("row", "template").agg(F.sum("power").alias("common")).join(names, "template")
    # no passage can match without this share of the template
    held = written(held.where(F.col("common") >= F.col("own") * (least ** 2 - 1e-9)).join(norms.drop("size"), "row"), "held-licenses")

    words = (legal.join(held.select("row").distinct(), "row")
             .select("row", F.posexplode("lines").alias("line", "text"))
             .select("row", "line", F.explode(_terms(F.col("text"))).alias("term")).join(weights, "term", "left")
             .withColumn("power", F.coalesce("power", F.lit(unknown))))
    words = written(words, "license-lines")
    ours = members.withColumn("ours", F.lit(True))
    each = words.join(held.select("row", "template"), "row").join(ours, ["template", "term"], "left")
    gains = each.groupBy("row", "template", "line").agg(F.sum(F.when(F.col("ours"), F.col("power")).otherwise(-F.col("power"))).alias("gain"))
    upto = Window.partitionBy("row", "template").orderBy("line")
    sums = gains.withColumn("sum", F.sum("gain").over(upto)).withColumn(
        "low", F.min(F.struct((F.col("sum") - F.col("gain")).alias("sum"), (-F.col("line")).alias("before"))).over(upto))
    spans = sums.groupBy("row", "template").agg(F.max(F.struct(
        (F.col("sum") - F.col("low.sum")).alias("gain"), (-F.col("low.before")).alias("first"), F.col("line").alias("last"))).alias("span"))

    inside = each.join(spans, ["row", "template"]).where(F.col("line").between(F.col("span.first"), F.col("span.last")))
    inside = inside.groupBy("row", "template", "span", "term", "power").agg(F.max("ours").alias("ours"))
    passages = inside.groupBy("row", "template", "span").agg(
        F.sum(F.when(F.col("ours"), F.col("power")).otherwise(0.0)).alias("common"), F.sum("power").alias("norm")).join(names, "template")
    found = (held.select("row", "template", "license", F.lit(2).alias("rank"), _score("common", "own", "norm").alias("score"),
                         F.lit(0).alias("first"), F.lit(None).cast("int").alias("last"))
             .union(passages.select("row", "template", "license", F.lit(1), _score("common", "own", "norm"), "span.first", "span.last"))
             .where(F.col("score") >= least))

    def renamed(passage: Column) -> Column:
        name = F.col("license")
        for of, title, other in RELATIVES:
            name = F.when((F.col("license") == of) & passage.rlike(f"(?i){title}"), other).otherwise(name)
        return name

    last = F.coalesce(F.col("last") + 1, F.lit(1 << 30))
    passage = F.array_join(F.slice("lines", F.col("first") + 1, last - F.col("first")), "\n")
    return (found.join(legal, "row").groupBy("row")
            .agg(F.max(F.struct("rank", "score", once(renamed, passage).alias("license"))).alias("whole")))


def scan_licenses(files: DataFrame, notices: dict[str, str] | None = None, least: float = 0.75, path_col: str = "path",
                  text_col: str = "text", carry: tuple[str, ...] = (),
                  texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row (path, *carry, license, score, inherited_from) per file.

    The whole file and its passages, such as a header in comments or a licence
    among notes, are compared with the notices and with ``texts``, (licence,
    text) pairs of whole licences and headers. The most similar one of at least
    ``least`` is the file's own, first of all one like the whole file; 'All
    rights reserved' on a line counts only where there is no other. A file
    without one takes that of the licence file in the nearest folder above,
    whose path ``inherited_from`` names. Without either, ``license`` is null.
    Null paths inherit nothing; null and empty texts have no notice. Repeated
    paths are looked at one by one.
    ``carry`` names further columns to return; those named like a column of the
    result are left out.
    """
    notices = notices or NOTICES
    text, path, row = F.col(text_col), F.col(path_col), row_key(path_col, text_col)
    name, folder = F.element_at(F.split(path, "/"), -1), F.regexp_replace(path, "/?[^/]*$", "")
    line = F.lit(None).cast("struct<rank: int, score: double, license: string>")
    if RESERVED in notices:
        reserved = NoticeMatcher(notices, RESERVED, least)
        line = F.when(reserved.may_match(text), F.array_max(F.transform(
            F.filter(F.split(text, "\n"), reserved.may_match), reserved.score)))
    whole = match_texts(files.select(row.alias("row"), text.alias("text")), [
        *((k, v) for k, v in notices.items() if k != RESERVED), *(license_texts() if texts is None else texts)], least)
    carry = tuple(c for c in carry if c not in (path_col, "license", "score", "inherited_from"))
    carried = F.struct(F.lit(None).cast("int"), *(F.col(f"`{c}`") for c in carry)).alias("carried")
    own = files.select(path.alias("path"), carried, folder.alias("folder"), row.alias("row"),
                       F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)).alias("states"),
                       line.alias("line"))
    own = written(own.join(whole, "row", "left").withColumn("best", F.greatest("line", "whole"))
                  .drop("row", "line", "whole"), "own-licenses")

    stated = own.where("states and best is not null").groupBy("folder").agg(
        F.max_by(F.struct("best.license", "path"), F.struct("best", "path")).alias("stated"))
    parts = F.split("folder", "/")
    above = own.select("folder").where("folder is not null").distinct().select(
        F.col("folder").alias("under"), F.explode(F.transform(
            F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("folder"))
    nearest = written(above.distinct().join(stated, "folder").groupBy("under").agg(
        F.max_by("stated", F.struct(F.length("folder"), "folder")).alias("stated")), "folder-licenses")
    found = own.join(nearest, own["folder"] == nearest["under"], "left")
    return found.select(F.col("path").alias(path_col), *(F.col(f"carried.`{c}`") for c in carry),
                        F.coalesce("best.license", "stated.license").alias("license"), F.col("best.score").alias("score"),
                        F.when(F.col("best").isNull(), F.col("stated.path")).alias("inherited_from"))
