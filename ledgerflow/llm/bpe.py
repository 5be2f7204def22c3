"""Byte-pair encoding by an automaton compiled from the merges.

The automaton reads tokens. At first its arcs are the single bytes and any may
follow any. Then one gadget is built in for each merge ``(a, b)``, in order: an arc
for the joined token is laid beside every ``a`` arc and leads where ``b`` leads, and
``a`` from now on leads to a copy of its state that lacks the ``b`` arc. What the
final automaton accepts is exactly what merging in order produces, and one text has
one such reading. Encoding follows arcs, the longest first; decoding emits their labels.

A copied state differs from its original in one missing arc, so states are kept as
chains of these differences, and an arc once looked up stays in a table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# how byte-level vocabularies cut text into words before merging
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# a space after anything but white space always begins a word, so texts can be cut there first
GAP = re.compile(r"(?<=\S) ")
WIDE_GAPS = tuple(f"{chr(c)} " for c in range(0x3001) if chr(c).isspace())
CACHED_WORDS, CACHED_ARCS = 3 << 18, 1 << 20


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    code points from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeAutomaton:
    """``labels`` are the bytes of each token id, ``merges`` pairs of ids in order of rank."""

    def __init__(self, labels: dict[int, bytes], merges: Sequence[tuple[int, int]]):
        self.labels = labels
        self.ids = {label: i for i, label in labels.items()}
        self.size = max(labels, default=0) + 1
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        self.missing: dict[tuple[int, int], int] = {}  # (state, arc) -> the merge that took it away
        self.arcs: dict[int, bool] = {}
        dead = []
        for rank, (a, b) in enumerate(merges):
            joined = self.ids[labels[a] + labels[b]]
            if joined in self.made:
                raise ValueError(f"two merges make token {joined}")
            if not self._leads(a, b, rank):
                dead.append(joined)  # earlier merges never leave a and b side by side
            self.missing[a, b] = rank
            self.parts[joined], self.made[joined] = (a, b), rank
        for token in dead:
            del self.ids[labels[token]]
        usable = [label for label, i in self.ids.items() if i in self.made or len(label) == 1]
        self.ids = {label: self.ids[label] for label in usable}
        # the longest label that begins with these up to three bytes
        self.longest: dict[bytes, int] = {}
        for label in usable:
            for start in {label[:1], label[:2], label[:3]}:
                self.longest[start] = max(self.longest.get(start, 1), len(label))

    def _taken(self, token: int, arc: int, until: int) -> bool:
        """Whether the state after ``token`` lost ``arc`` in a merge of rank ``until`` or before.

        A joined token leads where its second part led when it was made, so it
        shares what that state lacked by then.
        """
        while True:
            rank = self.missing.get((token, arc))
            if rank is not None and rank <= until:
                return True
            if token not in self.parts:
                return False
            until = min(until, self.made[token] - 1)
            token = self.parts[token][1]

    def _leads(self, token: int, arc: int, until: int) -> bool:
        """Whether ``arc`` leaves the state after ``token``.

        A joined arc was laid where the arc of its first part was at that time.
        """
        while True:
            if self._taken(token, arc, until):
                return False
            if arc not in self.parts:
                return True
            until = min(until, self.made[arc])
            arc = self.parts[arc][0]

    def follows(self, token: int, arc: int) -> bool:
        key = token * self.size + arc
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= CACHED_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._leads(token, arc, 1 << 60)
        return known

    def encode(self, word: bytes) -> tuple[int, ...]:
        """The one accepted reading of ``word``.

        No place in the word is reached by two readings, so going back after a
        dead end never repeats work.
        """
        whole = self.ids.get(word)
        if whole is not None:
            return (whole,)
        path: list[int] = []
        ends = [0]
        at, size, state = 0, len(word), None
        ids, arcs, longest, base = self.ids, self.arcs, self.longest, self.size
        width = longest.get(word[:3], 2) if size else 0
        while at < size:
            while width:
                token = ids.get(word[at:at + width])
                if token is not None:
                    if state is None:
                        break
                    follows = arcs.get(state * base + token)
                    if self.follows(state, token) if follows is None else follows:
                        break
                width -= 1
            if width:
                path.append(token)
                state = token
                at += width
                ends.append(at)
                width = min(longest.get(word[at:at + 3], 2), size - at)
            else:
                path.pop()
                state = path[-1] if path else None
                end = ends.pop()
                at = ends[-1]
                width = end - at - 1
        return tuple(path)


class Tokenizer(dict):
    """A byte-level vocabulary; as a dict it keeps the ids of pieces of text it has seen."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        spec = json.loads(vocabulary)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
        labels = {i: bytes(letters[c] for c in s) for s, i in vocab.items() if s not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.automaton = MergeAutomaton(labels, [(vocab[a], vocab[b]) for a, b in pairs])
        self.labels = labels | {i: s.encode() for s, i in self.special.items()}
        by_length = sorted(self.special, key=len, reverse=True)
        self.apart = regex.compile(f"({'|'.join(map(regex.escape, by_length))})") if by_length else None

    def __missing__(self, piece: str) -> tuple[int, ...]:
        """Ids of a space and ``piece``."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[piece] = self._merged(f" {piece}")
        return ids

    def _merged(self, text: str) -> tuple[int, ...]:
        words = (w.encode("utf-8", "replace") for w in SPLIT.findall(text))
        return tuple(chain.from_iterable(map(self.automaton.encode, words)))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; the strings of special tokens stand for these tokens."""
        out: list[int] = []
        for part in self.apart.split(text or "") if self.apart else [text or ""]:
            if part in self.special:
                out.append(self.special[part])
            else:
                wide = any(gap in part for gap in WIDE_GAPS) or part.startswith(" ")
                first, *pieces = GAP.split(part) if wide else part.split(" ")
                out += self._merged(first)
                out += chain.from_iterable(map(self.__getitem__, pieces))
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text that the labels of ``ids`` spell."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes) -> Tokenizer:
    """The compiled vocabulary, kept for later tasks of the same worker."""
    return Tokenizer(vocabulary)


def _with_column(rows: DataFrame, source: str, name: str, kind: T.DataType, apply: Callable[[pa.Array], pa.Array]) -> DataFrame:
    schema = T.StructType([*rows.drop(name).schema, T.StructField(name, kind)])
    at = rows.drop(name).columns.index(source)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a few texts at a time, since ids take more room than text
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, apply(part.column(at))], schema.fieldNames())

    return rows.drop(name).mapInArrow(mapped, schema)


def encode_texts(docs: DataFrame, vocabulary: str | Path) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole ``text``.

    ``vocabulary`` is the path of a byte-level BPE file in the ``tokenizers`` library's
    JSON format, read on the driver. No tokens are added around a text; null and
    empty texts have no ids. A column named ``ids`` is replaced.
    """
    spec = Path(vocabulary).read_bytes()

    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array(map(tokenizer(spec).encode, texts.to_pylist()), pa.list_(pa.int32()), size=len(texts))

    return _with_column(docs, "text", "ids", T.ArrayType(T.IntegerType()), encoded)


def decode_ids(rows: DataFrame, vocabulary: str | Path) -> DataFrame:
    """``rows`` with ``decoded``, the text of the token ``ids``, special tokens included; null ids give an empty text."""
    spec = Path(vocabulary).read_bytes()

    def decoded(lists: pa.Array) -> pa.Array:
        ids = lists.flatten().to_numpy().tolist()
        ends = np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)).tolist()
        return pa.array([tokenizer(spec).decode(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.string())

    return _with_column(rows, "ids", "decoded", T.StringType(), decoded)
