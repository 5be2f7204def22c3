"""Alignment of the tokens that two vocabularies cut a text into.

Both readings cover the same bytes, so each token is an interval of byte offsets. The
intervals of both are sorted by their starts; wherever the next start reaches the
greatest end so far, both vocabularies begin a token and a new group begins. Tokens of
one group overlap and count as linked, all of the one side with all of the other.

How well two tokens translate each other shows in the number of documents that link
them. These counts cover the whole corpus and are too many for one task, so documents
are read in blocks: a block asks for the counts of its own pairs only, each once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerflow.llm.bpe import WIDE_GAPS, byte_letters
from ledgerflow.sinks.checkpoints import materialize

# neither vocabulary joins a space to what stands before it, unless that is white space too
GAP = re.compile(r"(?<=\S) (?!\Z)")
BLOCK_BYTES, READ_WORDS, JOINED_WORDS, SLICE_WORDS, WIDE_GROUP = 8 << 20, 30_000, 500, 1 << 16, 1 << 12


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of the group of each interval, from 0 in order of position; overlapping ones share a group."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(starts), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return group


def expand(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + size[i] - 1`` for each i, one after another."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


class Aligner:
    """Two vocabularies: ``a`` byte-level BPE in JSON, ``b`` a sentencepiece model."""

    def __init__(self, a: bytes, b: bytes):
        self.a = Tokenizer.from_str(a.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        letters = byte_letters()
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        vocabulary = {i: s for s, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(letters[c] for c in vocabulary[i]) if i not in special else special[i]
                        for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.signed = np.array([[f"{i}{sign}" for sign in ",|;"] for i in range(max(len(self.a_bytes), len(self.b_bytes)))], object)
        self.a_length, self.b_length = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))

    def read(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a space and ``text`` in both vocabularies."""
        (a,) = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)
        return a.ids, self.b.encode(text)

    def spells(self, text: str, a: Sequence[int], b: Sequence[int]) -> bool:
        """Whether both readings spell a space and ``text`` byte for byte."""
        whole = f" {text}".encode()
        return b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group of each A token, group of each B token, and the byte at which each group begins."""
        sizes = self.a_length[a], self.b_length[b]
        ends = np.concatenate([np.cumsum(s) for s in sizes])
        starts = ends - np.concatenate(sizes)
        group = coalesce_intervals(starts, ends)
        at = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(at, group, starts)
        return group[:len(a)], group[len(a):], at

    def links(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """Group, A id, B id and number of all links; a pair of ids can come several times."""
        a_size, b_size = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
        b_first = np.cumsum(b_size) - b_size
        usual = (a_size * b_size <= WIDE_GROUP)[a_group]
        times = b_size[a_group[usual]]
        left = np.repeat(np.flatnonzero(usual), times)
        right = expand(b_first[a_group[usual]], times)
        parts = [(a_group[left], a[left], b[right], np.ones(len(left), np.int64))]
        a_first = np.cumsum(a_size) - a_size
        for g in np.flatnonzero(a_size * b_size > WIDE_GROUP):
            # repeated ids of a long group are paired once, with their number
            x, nx = np.unique(a[a_first[g]:a_first[g] + a_size[g]], return_counts=True)
            y, ny = np.unique(b[b_first[g]:b_first[g] + b_size[g]], return_counts=True)
            parts.append((np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(nx, ny).ravel()))
        return tuple(map(np.concatenate, zip(*parts)))

    def written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> list[str]:
        """Ids in the order of their groups, A first, each with the sign that follows it: ``,`` inside, ``|`` and ``;`` at an end."""
        group, ids = np.concatenate([a_group, b_group]), np.concatenate([a, b])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        part = (group * 2 + side)[order]
        last = np.append(part[1:] != part[:-1], True) if len(part) else part > 0
        return self.signed[ids[order], np.where(last, side[order] + 1, 0)].tolist()


@dataclass
class Words:
    """What both vocabularies make of some words, by word: numbers of tokens, groups and links, groups as text, and links.

    The links of all words stand one after another in ``pair`` and ``times``, ``stored``
    of them for each word; a pair is the A id times 2**32 plus the B id.
    """

    sums: np.ndarray
    names: np.ndarray
    stored: np.ndarray
    pair: np.ndarray
    times: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Words]) -> Words:
        return cls(*(np.concatenate([getattr(p, f.name) for p in parts], axis=-1) for f in fields(cls)))


def read_words(aligner: Aligner, words: Sequence[str]) -> Words:
    """Align ``words``, each with a space before it; one that isn't spelt alike by both has no name."""
    ends_open = [not w or w[-1].isspace() for w in words]  # what follows would join such an end
    joined = [i for i, is_open in enumerate(ends_open) if not is_open]
    parts = [joined[i:i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
    parts += [[i] for i, is_open in enumerate(ends_open) if is_open]
    order: list[int] = []
    readings: list[tuple[np.ndarray, np.ndarray]] = []
    while parts:
        part = parts.pop()
        text = " ".join([words[i] for i in part])
        a, b = aligner.read(text)
        if aligner.spells(text, a, b):
            order += part
            readings.append((np.array(a, np.int64), np.array(b, np.int64)))
        elif len(part) > 1:
            parts += [[i] for i in part]
    a, b = (np.concatenate([r[k] for r in readings]) if readings else np.zeros(0, np.int64) for k in (0, 1))
    a_group, b_group, at = aligner.groups(a, b)
    lengths = np.array([len(words[i].encode()) + 1 for i in order], np.int64)
    of_group = np.array(order, np.int64)[np.searchsorted(np.cumsum(lengths), at, side="right")] if len(at) else at
    sizes = [np.bincount(g, minlength=len(at)) for g in (a_group, b_group)]
    sums = np.stack([np.bincount(of_group, s, len(words)) for s in (*sizes, np.ones(len(at)), sizes[0] * sizes[1])]).astype(np.int64)
    group, x, y, times = aligner.links(a, b, a_group, b_group, len(at))
    of_link = of_group[group]
    by_word = np.argsort(of_link, kind="stable")
    stored = np.bincount(of_link, minlength=len(words))
    names = np.full(len(words), None, object)
    text = aligner.written(a, b, a_group, b_group)
    end = 0
    for i, n in zip(order, (sums[0] + sums[1])[order].tolist()):
        names[i] = "".join(text[end:end + n])
        end += n
    return Words(sums, names, stored, (x << 32 | y)[by_word], times[by_word])


def align_block(aligner: Aligner, texts: Sequence[str | None]) -> Iterator[list[pa.Array]]:
    """The columns of ``ALIGNED`` for all ``texts``, some rows at a time."""
    seen: dict[str, int] = {}
    docs = [np.array([seen.setdefault(w, len(seen)) for w in cut(t)], np.int64) if t else np.zeros(0, np.int64) for t in texts]
    found = list(seen)
    words = Words.joined([read_words(aligner, found[i:i + READ_WORDS]) for i in range(0, max(1, len(found)), READ_WORDS)])
    spelt, first = np.not_equal(words.names, None), np.cumsum(words.stored) - words.stored
    distinct, number = np.unique(words.pair, return_inverse=True)
    start = 0
    while start < len(docs):
        end, size = start + 1, len(docs[start])
        while end < len(docs) and size + len(docs[end]) <= SLICE_WORDS:
            size += len(docs[end])
            end += 1
        part = [d if spelt[d].all() else d[:0] for d in docs[start:end]]
        doc, word = np.repeat(np.arange(len(part)), list(map(len, part))), np.concatenate(part)
        sums = [np.bincount(doc, s[word], len(part)).astype(np.int64) for s in words.sums]
        # a document's words first, each once with its number, then their links
        key, repeats = np.unique(doc * len(seen) + word, return_counts=True)
        doc, word = np.divmod(key, max(1, len(seen)))
        n = words.stored[word]
        link = expand(first[word], n)
        key, at = np.unique(np.repeat(doc, n) * len(distinct) + number[link], return_inverse=True)
        times = np.bincount(at, np.repeat(repeats, n) * words.times[link], len(key)).astype(np.int64)
        doc, pair = np.divmod(key, max(1, len(distinct)))
        offsets = pa.array(np.searchsorted(doc, np.arange(len(part) + 1)), pa.int32())
        yield [*map(pa.array, sums), pa.array(["".join(words.names[d])[:-1] for d in part], pa.string()),
               pa.ListArray.from_arrays(offsets, distinct[pair]), pa.ListArray.from_arrays(offsets, times)]
        start = end


def cut(text: str) -> list[str]:
    """``text`` cut at spaces after anything but white space, where neither vocabulary has a token across."""
    narrow = text[0] != " " and text[-1] != " " and not any(gap in text for gap in WIDE_GAPS)
    return text.split(" ") if narrow else GAP.split(text)


@lru_cache(maxsize=1)
def aligner(a: bytes, b: bytes) -> Aligner:
    """The two vocabularies, kept for later tasks of the same worker."""
    return Aligner(a, b)


ALIGNED = T.StructType([
    *(T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")), T.StructField("groups", T.StringType()),
    T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])
SCORES = T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])


def align_texts(docs: DataFrame, a: str | Path, b: str | Path) -> DataFrame:
    """Align the tokens of every whole ``text``; the result has the other columns of ``docs`` and ``ALIGNED``.

    ``a`` is the path of a byte-level BPE vocabulary in JSON, ``b`` that of a
    sentencepiece model that adds a space before a text; A reads that space too. Both
    are read on the driver. ``groups`` lists the token ids of each group, as in
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the linked ids of a document, each pair once
    as A id times 2**32 plus B id, and ``times`` how often it is linked. ``block``
    numbers documents that were read together. Null and empty texts, and those that
    the tokens of a vocabulary don't spell, have no tokens. Columns of the same names
    are replaced.
    """
    specs = Path(a).read_bytes(), Path(b).read_bytes()
    kept = [c for c in docs.columns if c not in (*ALIGNED.fieldNames(), "block", "text")]
    schema = T.StructType([*docs.select(*kept).schema, T.StructField("block", T.LongType()), *ALIGNED])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, others = batch.column(len(kept)), batch.select(range(len(kept)))
            rows = max(1, len(batch) * BLOCK_BYTES // max(texts.nbytes, 1))
            for start in range(0, len(batch), rows):
                done = start
                for columns in align_block(aligner(*specs), texts.slice(start, rows).to_pylist()):
                    n = len(columns[0])
                    yield pa.RecordBatch.from_arrays(
                        [*others.slice(done, n).columns, pa.array([block] * n, pa.int64()), *columns], schema.fieldNames())
                    done += n
                block += 1

    return docs.select(*kept, "text").mapInArrow(aligned, schema)


def score_links(aligned: DataFrame) -> DataFrame:
    """Weigh the links of each document by how many documents of the whole corpus have them.

    Takes the rows of :func:`align_texts`. A pair's count is the number of documents
    that link it. Adds ``count_sum``, the counts of all links of a document, and
    ``n_best``, how many of its links have the highest count of their A id, ties
    included. ``block``, ``pairs`` and ``times`` go.
    """
    stored = materialize(aligned)
    asked = materialize(stored.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").count())
    counts = asked.groupBy("pair").agg(F.sum("count").alias("count")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    known = materialize(counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("best")).alias("is_best")))
    answers = asked.select("block", "pair").join(known, "pair")
    kept = [c for c in stored.columns if c not in ("block", "pairs", "times", *SCORES.fieldNames())]
    schema = T.StructType([*stored.select(*kept).schema, *SCORES])

    def scored(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        known, count, is_best = (pairs[c].to_numpy() for c in ("pair", "count", "is_best"))
        lists = docs["pairs"].combine_chunks()
        at = np.searchsorted(known, lists.flatten().to_numpy())
        times = docs["times"].combine_chunks().flatten().to_numpy()
        doc = np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy())
        sums = np.zeros((2, len(docs)), np.int64)
        np.add.at(sums[0], doc, times * is_best[at])
        np.add.at(sums[1], doc, times * count[at])
        return pa.Table.from_arrays([*docs.select(kept).columns, *map(pa.array, sums)], schema.fieldNames())

    return stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema)
