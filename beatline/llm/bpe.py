"""Byte-level BPE encoding and decoding with a published tokenizer file."""

from __future__ import annotations

import hashlib
import heapq
import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space but the blank: the words of a text depend on what precedes a blank only where one of these, another blank or the end follows it.
OTHER_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace() and c != 0x20]
#: Longer words are merged with a heap, as scanning all ranks for each merge takes quadratic time.
SHORT = 128
#: Short words merged in one go.
SIDE_BY_SIDE = 1 << 12
#: Characters of texts encoded together.
TOGETHER = 1 << 20
#: Pieces of text whose ids a worker remembers.
REMEMBERED = 200_000
#: Bits of an id where it is packed with another one or with a rank.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_RANK = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file, and its byte.

    Printable Latin-1 characters stand for themselves; the others, in order,
    take the code points from 256 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class Merger:
    """Turns words, given as bytes, into packed ids: little-endian unsigned 32-bit integers.

    ``merges`` maps two adjacent ids (left << ID_BITS | right) to the rank of
    their merge and the id it makes (rank << ID_BITS | id), so that the least
    entry of a row of ranks also tells what to put in place.
    """

    def __init__(self, byte_ids: list[int], merges: dict[int, int]):
        self.byte_ids, self.merges = np.array(byte_ids), merges
        self.keys = np.array([*sorted(merges), NO_RANK])
        self.ranks = np.array([*(merges[k] for k in sorted(merges)), NO_RANK])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << ID_BITS | right
        at = np.searchsorted(self.keys, pair)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_RANK)

    def packed(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. Words of like length are merged side by side."""
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        found: list[bytes] = [b""] * len(words)
        short = bisect_right(order, SHORT, key=lambda k: len(words[k]))
        for start in range(0, short, SIDE_BY_SIDE):
            block = order[start:min(start + SIDE_BY_SIDE, short)]
            for k, ids in self.scan([words[k] for k in block]):
                found[block[k]] = ids
        for k in order[short:]:
            found[k] = np.array(self.queue(self.byte_ids[list(words[k])].tolist()), "<u4").tobytes()
        return found

    def scan(self, words: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """(position, ids) of each word.

        A row of ``parts`` holds a word's ids, ending in -1; ``ranks[:, i]``
        belongs to the boundary between parts i and i + 1. Each round deletes
        the boundary of least rank in every word that still has one.
        """
        size = max(map(len, words)) + 1
        raw = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(-1, size)
        columns, row = np.arange(size), np.arange(len(words))
        left = np.array([len(w) for w in words])
        parts = np.where(columns < left[:, None], self.byte_ids[raw], -1)
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(row):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(row)), at]
            done = least == NO_RANK
            if done.any():
                width, ids = 4 * parts.shape[1], parts[done].astype("<u4").tobytes()
                for k, (word, n) in enumerate(zip(row[done].tolist(), left[done].tolist(), strict=True)):
                    yield word, ids[k * width:k * width + 4 * n]
                row, left, parts, ranks, at, least = (x[~done] for x in (row, left, parts, ranks, at, least))
                if not len(row):
                    return
            line, cut = np.arange(len(row)), at[:, None]
            parts[line, at] = least & ID_MASK
            parts = np.where(columns[:parts.shape[1] - 1] <= cut, parts[:, :-1], parts[:, 1:])
            ranks = np.where(columns[:ranks.shape[1] - 1] < cut, ranks[:, :-1], ranks[:, 1:])
            left = left - 1
            for near in (at - 1, at):
                has = np.flatnonzero((near >= 0) & (near < ranks.shape[1]))
                spot = near[has]
                ranks[has, spot] = self.rank(parts[has, spot], parts[has, spot + 1])
            if not ranks.shape[1]:
                ranks = np.full((len(row), 1), NO_RANK)

    def queue(self, parts: list[int]) -> list[int]:
        """The same merges for a long word: boundaries wait in a heap, parts are linked both ways."""
        end, rank = len(parts), self.merges.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(found, i, parts[i], parts[i + 1]) for i in range(end - 1)
                if (found := rank(parts[i] << ID_BITS | parts[i + 1]))]
        heapq.heapify(heap)
        while heap:
            least, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= end or parts[j] != right:
                continue
            parts[i], parts[j] = least & ID_MASK, -1
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (found := rank(parts[a] << ID_BITS | parts[b])):
                    heapq.heappush(heap, (found, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]


class ByteBPE:
    """Encodes texts to ids and back, as the tokenizer's own library does."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a byte-level BPE tokenizer file."""
        read = json.loads(definition)
        model, added = read["model"], read.get("added_tokens", [])
        if (model["type"], (read.get("pre_tokenizer") or {}).get("type"), read.get("normalizer")) != (
                "BPE", "ByteLevel", None) or read["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        if any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that match loosely are not supported")
        vocab, letters = model["vocab"], byte_letters()
        merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges[vocab[left] << ID_BITS | vocab[right]] = (rank + 1) << ID_BITS | vocab[left + right]
        self.merger = Merger([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], merges)
        self.known: dict[str, bytes] = {}
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.find = regex.compile(WORDS).findall
        self.pieces = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in added)]))
        for token, at in vocab.items():
            self.pieces[at] = bytes(letters[c] for c in token)
        for t in added:
            self.pieces[t["id"]] = t["content"].encode()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each whole text; the strings of added tokens become their ids.

        Texts are taken together up to TOGETHER characters, so that their new
        pieces are merged side by side.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.pieces_of(text))
            size += len(text)
            if size >= TOGETHER:
                yield from self.encode_pieces(waiting)
                waiting, size = [], 0
        yield from self.encode_pieces(waiting)

    def pieces_of(self, text: str) -> list[str]:
        """Cuts a text where no word crosses: at added tokens, and at blanks or else between words."""
        if not any(t in text for t in self.added):
            return self.plain_pieces(text)
        return [piece for part in self.cut.split(text)
                for piece in ([part] if part in self.added else self.plain_pieces(part))]

    def plain_pieces(self, text: str) -> list[str]:
        """Texts with single blanks are cut before these, which is much faster than finding each word."""
        if text.endswith(" ") or "  " in text or any(" " + space in text for space in OTHER_SPACE):
            return self.find(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def encode_pieces(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        known.update(self.added)
        new = set(chain.from_iterable(texts)).difference(known)
        cut = {p: self.find(p) for p in new if not (p.isascii() and p[1:].isalpha() and p[0] == " ")}
        words = list(new.difference(cut).union(chain.from_iterable(cut.values())).difference(known))
        packed = self.merger.packed([w.encode("utf-8", "surrogatepass") for w in words])
        known.update(zip(words, packed, strict=True))
        known.update([(p, b"".join(map(known.__getitem__, w))) for p, w in cut.items()])
        for pieces in texts:
            yield b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(digest: str, definition: str) -> ByteBPE:
    return ByteBPE(definition)


def codec_columns(spark: SparkSession, tokenizer_file: str):
    """(encode, decode, round_trip): functions from column to column.

    ``encode`` turns text into packed ids (binary: little-endian unsigned
    32-bit integers, as training files hold them); ``decode`` turns packed ids
    into text. ``round_trip`` turns text into a struct of its ids and the text
    that they decode to; ``decode(encode(...))`` would make Spark encode twice
    where the ids are used as well. Null and empty texts have no ids. The file
    is read here and sent to the workers, each of which prepares it once.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    digest, sent = hashlib.sha256(definition.encode()).hexdigest(), spark.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = _codec(digest, sent.value).encode
        return pa.array(encode(t.as_py() or "" for t in texts), pa.binary(), size=len(texts))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        decode = _codec(digest, sent.value).decode
        return pa.array((decode(t.as_py() or b"") for t in ids), pa.string(), size=len(ids))

    @F.arrow_udf("struct<ids: binary, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(digest, sent.value)
        ids = pa.array(codec.encode(t.as_py() or "" for t in texts), pa.binary(), size=len(texts))
        back = pa.array((codec.decode(i.as_py()) for i in ids), pa.string(), size=len(ids))
        return pa.StructArray.from_arrays([ids, back], ["ids", "text"])

    return encoded, decoded, both
