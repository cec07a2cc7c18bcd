"""Repairs the turn order of conversations with the cheapest edits."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.tables import written

#: What may be done to a turn, and its cost. In a repaired conversation, users and assistants take
#: turns, a user first and an assistant last; one system turn may go before them.
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Keeping a turn that breaks off costs this much more.
BROKEN = 5
#: After these states (nothing yet, system, user, assistant) ...
STATES = range(4)
#: ... a turn of this kind leads to this state. A conversation may end in state 0 or 3.
NEXT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
ENDS = (0, 3)
ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: Any character but white space.
INK = r"[^\x20\x09-\x0D]"


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product that adds costs and takes the least sum."""
    return (a[:, :, None] + b[None]).min(1)


def _inserts() -> np.ndarray:
    """Least cost of getting from one state to another by new turns alone."""
    step = np.full((4, 4), np.inf)
    np.fill_diagonal(step, 0)
    for (kind, a), b in NEXT.items():
        if kind != "s":
            step[a, b] = INSERT
    return _product(_product(step, step), _product(step, step))


@lru_cache(maxsize=None)
def moves(symbol: str) -> dict[str, tuple[int, dict[int, int]]]:
    """What may be done to a turn, letter by letter: its cost, and the state it leads to from each state.

    A symbol is s, u, a or o (another role) as it is, upper-case for a turn
    that breaks off, and x for one that has to go.
    """
    found = {"D": (DELETE, {s: s for s in STATES})}
    if symbol != "x":
        more = BROKEN * symbol.isupper()
        found["K"] = (KEEP + more, {a: b for (kind, a), b in NEXT.items() if kind == symbol.lower()})
        found["R"] = (REROLE + more, {a: b for (kind, a), b in NEXT.items() if kind != "s"})
    return found


@lru_cache(maxsize=None)  # seven symbols and some dozen powers
def run_costs(symbol: str, power: int) -> np.ndarray:
    """Least cost from state to state over 2**power equal turns, with new turns before each."""
    if power:
        half = run_costs(symbol, power - 1)
        return _product(half, half)
    step = np.full((4, 4), np.inf)
    for cost, to in moves(symbol).values():
        for a, b in to.items():
            step[a, b] = min(step[a, b], cost)
    return _product(_inserts(), step)


def _before(symbol: str, count: int, rest: np.ndarray) -> np.ndarray:
    """Least costs from each state before ``count`` equal turns, given those after them."""
    for power in range(count.bit_length()):
        if count >> power & 1:
            rest = (run_costs(symbol, power) + rest).min(1)
    return rest


def _choice(symbol: str, state: int, here: list[float], after: list[float]) -> tuple[str, int]:
    """The first letter, by the alphabet, that lies on a cheapest way, and the state it leads to."""
    ways = [(letter, to[state]) for letter, (cost, to) in moves(symbol).items()
            if state in to and cost + after[to[state]] == here[state]] if symbol else []
    ways += [("I", b) for (kind, a), b in NEXT.items() if kind != "s" and a == state and INSERT + here[b] == here[state]]
    return min(ways)


def cheapest_edits(symbols: str) -> tuple[int, str, str]:
    """(cost, letters of all edits, role initial of each edit or blank for a turn that goes).

    Of equally cheap edits those come back whose letters come first by the
    alphabet. Runs of equal symbols are passed over by powers of two to learn
    the costs between them; then the choices are made run by run.
    """
    runs, start = [], 0
    for k in range(1, len(symbols) + 1):
        if k == len(symbols) or symbols[k] != symbols[start]:
            runs.append((symbols[start], k - start))
            start = k
    end = _inserts()[:, ENDS].min(1)
    costs = [end]
    for symbol, count in reversed(runs):
        costs.append(_before(symbol, count, costs[-1]))
    total, state, letters, roles = costs[-1][0], 0, [], []

    def go(symbol: str, here: list[float], after: list[float]) -> None:
        nonlocal state
        letter = "I"
        while letter == "I" and (symbol or here[state]):
            letter, new = _choice(symbol, state, here, after)
            letters.append(letter)
            roles.append(" " if letter == "D" else " sua"[new])
            state = new

    for (symbol, count), after in zip(runs, costs[-2::-1], strict=True):
        inside = [after.tolist()]
        for _ in range(count):
            after = (run_costs(symbol, 0) + after).min(1)
            inside.append(after.tolist())
        for k in range(count, 0, -1):
            go(symbol, inside[k], inside[k - 1])
    go("", end.tolist(), [])
    return int(total), "".join(letters), "".join(roles)


def _repaired(symbols: pa.Array) -> pa.Array:
    cost, audit, turns = [], [], []
    for text in symbols:
        own, letters, roles = cheapest_edits(text.as_py() or "")
        no, kept = 0, []
        for letter, role in zip(letters, roles, strict=True):
            no += letter != "I"
            if letter != "D":
                kept.append({"no": None if letter == "I" else no, "role": None if letter == "K" else ROLES[role]})
        cost.append(own)
        audit.append(letters)
        turns.append(kept)
    kind = pa.list_(pa.struct([("no", pa.int32()), ("role", pa.string())]))
    return pa.StructArray.from_arrays([pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(turns, kind)],
                                      ["cost", "audit", "turns"])


def find_faults(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """The turns of all conversations, numbered from 1, with their faults: (conv, no, turn, role, text, fault, illegal).

    ``fault`` is the first that holds: ``blank`` (nothing but white space),
    ``duplicate`` (same role and text as an earlier turn), ``truncated`` (does not
    end in a full stop, question or exclamation mark), else null. ``illegal``
    tells that the role can't follow the one before. Turns without a number come
    first; among equal numbers, roles and texts decide. Null roles and texts are
    read as one blank. Rows without a conversation are one conversation.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(" "))
    turns = rows.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"),
                        blank(role_col).alias("role"), blank(text_col).alias("text"))
    alike, ordered = Window.partitionBy("conv").orderBy("role", "text", "turn"), Window.partitionBy("conv").orderBy(
        "turn", "role", "text", "repeats")
    repeats = (F.lag("role").over(alike) == F.col("role")) & (F.lag("text").over(alike) == F.col("text"))
    last = F.regexp_extract("text", rf"({INK})[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(ordered), initial)
    return (turns.withColumn("repeats", F.coalesce(repeats, F.lit(False)))
            .withColumn("no", F.row_number().over(ordered)).withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
            .withColumn("fault", F.when(last == "", "blank").when(F.col("repeats"), "duplicate")
                        .when(~last.isin(".", "!", "?"), "truncated")).drop("repeats"))


def _symbol() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
            .otherwise(known))


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(one row per conversation, the repaired turns).

    A turn may be kept, given the role of user or assistant, or deleted, and
    empty turns may be inserted; see the costs above. Blank and duplicate turns
    have to go (see ``find_faults``). The cheapest edits are made; of equally
    cheap ones, those whose initials come first by the alphabet.

    Per conversation: ``gaps`` (turn numbers missing between its first and
    last), how many turns are ``blank``, ``duplicate``, ``truncated`` and
    ``illegal``, ``cost`` and ``audit`` (the initials of all edits). Turns: the
    conversation, ``place`` from 0, ``role`` and ``text``. Only one letter per
    turn is brought together for a conversation, never its texts. An empty
    table gives two empty results.
    """
    turns = written(find_faults(rows, conv_col, turn_col, role_col, text_col), "numbered-turns")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    symbols = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("no", _symbol().alias("symbol")))),
                                       lambda t: t["symbol"]), "")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    told = turns.groupBy("conv").agg(gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
                                     F.count_if("illegal").alias("illegal"), symbols.alias("symbols"))
    repair = F.arrow_udf(_repaired, "struct<cost: long, audit: string, turns: array<struct<no: int, role: string>>>")
    told = written(told.withColumn("repaired", repair("symbols")).drop("symbols"), "repaired-conversations")
    kept = told.select("conv", F.posexplode("repaired.turns").alias("place", "kept")).select(
        "conv", "place", F.col("kept.no").alias("no"), F.col("kept.role").alias("new_role"))
    repaired = kept.join(turns.select("conv", "no", "role", "text"), ["conv", "no"], "left").select(
        F.col("conv.id").alias(conv_col), "place", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return told.select(F.col("conv.id").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal",
                       "repaired.cost", "repaired.audit"), repaired
