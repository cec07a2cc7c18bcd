"""Formats conversations for training, with a mask of the text to learn."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which role may follow which, and whose text is learned.

    ``reserved`` strings are control strings of other formats; they are escaped
    inside texts like the template's own marks.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: tuple[str, ...] = ("system", "user")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def _marks(self) -> list[str]:
        return sorted({m.strip() for m in (self.opening, self.closing, *self.reserved)})

    def escape(self, text: Column) -> Column:
        """Puts a backslash after the first character of every control string.

        One that already has backslashes there gets one more, which makes the
        change reversible for all texts.
        """
        spots = (rf"(?<={re.escape(m[0])})(?=\\*{re.escape(m[1:])})" for m in self._marks())
        return F.regexp_replace(text, F.lit("|".join(spots)), F.lit(r"\\"))

    def unescape(self, text: Column) -> Column:
        spots = (rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in self._marks())
        return F.regexp_replace(text, F.lit("|".join(spots)), F.lit(""))


def format_conversations(rows: DataFrame, template: ChatTemplate | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row (id, valid, segments, formatted) per conversation.

    ``segments`` are the pieces of the formatted text in order, each with its
    ``loss`` flag, which is true for the texts of learned roles only. ``valid``
    says whether the roles follow the template's state machine; conversations
    that don't are formatted all the same. Null texts and roles count as empty,
    line feeds in a role as blanks. Rows with equal turn numbers are ordered by
    role and text. A conversation is one value in the result, so one must fit in
    a task; the number of conversations has no bound.
    """
    template = template or ChatTemplate()
    turns = rows.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), F.translate(F.coalesce(role_col, F.lit("")), "\n", " ").alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).alias("t"))
    grouped = turns.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(template.opening), template.escape(turn["role"]), F.lit("\n")).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(template.escape(turn["text"]).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))

    state = F.aggregate("turns", F.lit("start"), lambda now, turn: F.coalesce(*(
        F.when((now == before) & turn["role"].isin(*after), turn["role"])
        for before, after in [("start", template.start), *template.follows.items()]), F.lit("wrong")))
    return (grouped.select("id", (state != "wrong").alias("valid"),
                           F.flatten(F.transform("turns", segments)).alias("segments"))
            .select(F.col("id").alias(id_col), "valid", "segments",
                    F.array_join(F.col("segments.text"), "").alias("formatted")))


def read_turns(formatted: Column | str, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    template = template or ChatTemplate()
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    parts = F.split(text, re.escape(template.opening))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.char_length(role) + 2,
                           F.char_length(part) - F.char_length(role) - 1 - len(template.closing))
        return F.struct(template.unescape(role).alias("role"), template.unescape(body).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def learned_text(segments: Column | str, template: ChatTemplate | None = None) -> Column:
    """All text under the loss mask, unescaped."""
    template = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
