"""Removing passages that other documents already have, by hashing lines.

Each text is cut into units: its lines, and long lines further at places that the
words themselves choose, so that a passage is cut alike wherever in a line it
stands. Units are normalised and hashed; Spark groups the hashes of the whole
corpus and keeps the occurrence that comes first by document and place. The units
at both ends of a passage also hold other words and match nothing, so each match
is extended word by word for as long as the kept occurrence reads the same. Where
that gives a stretch that is long enough, it is removed; its offsets in the
original text are returned with the text that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sinks.checkpoints import materialize

REACH, LONGEST = 4, 64
# words around a kept occurrence with which a match is compared on each side: as many as a unit
# that only partly belongs to the passage can have
AROUND = LONGEST
WORD = regex.compile(r"[^\x20\x09-\x0D]+")


def normal_words(text: str) -> list[bytes]:
    """The words of a text as they are compared, without case."""
    return text.lower().encode("utf-8", "replace").split()


def units(text: str) -> tuple[list[int], list[int], list[int], list[int]]:
    """Number of the first word, number after the last word, word count and digest of each unit.

    A unit ends with its line, or after a word whose hash is the smallest among
    ``REACH`` words to each side, or after ``LONGEST`` words. Digests ignore case
    and white space. Between two units lies only white space.
    """
    words, breaks = [], []
    for line in text.lower().encode("utf-8", "replace").split(b"\n"):
        words += line.split()
        breaks.append(len(words) - 1)
    if not words:
        return [], [], [], []
    hashes = np.array([*map(xxhash.xxh32_intdigest, words)], np.int64)
    padded = np.pad(hashes, REACH, constant_values=1 << 32)
    before, after = padded[:len(words)].copy(), padded[REACH + 1:REACH + 1 + len(words)].copy()
    for i in range(1, REACH):
        np.minimum(before, padded[i:i + len(words)], out=before)
        np.minimum(after, padded[REACH + 1 + i:REACH + 1 + i + len(words)], out=after)
    # the first of equal words counts as the smallest, except in a row of equal ones
    last = (hashes < before) & (hashes <= after)
    last[breaks] = True
    last[-1] = True
    firsts = [0, *(np.flatnonzero(last[:-1]) + 1).tolist(), len(words)]
    cuts = [i for a, b in zip(firsts, firsts[1:]) for i in range(a, b, LONGEST)] + [len(words)]
    digests = [xxhash.xxh3_64_intdigest(b" ".join(words[a:b])) - (1 << 63) for a, b in zip(cuts, cuts[1:])]
    return cuts[:-1], cuts[1:], [b - a for a, b in zip(cuts, cuts[1:])], digests


UNITS = "doc_id bigint, start int, end int, digest bigint"


def hashed_units(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (word numbers in the text) and ``digest`` of every unit."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, starts, ends, digests = [], [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    a, b, _, d = units(text.as_py() or "")
                    ids += [doc_id] * len(d)
                    starts += a
                    ends += b
                    digests += d
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.int64())],
                    ["doc_id", "start", "end", "digest"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, UNITS)


def surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (``kept_id``, ``kept_at``, ``side``) with ``around``, the words before (side -1) or after (1) that word number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                out = []
                for doc_id, text, asked in zip(*(c.to_pylist() for c in part.columns)):
                    words = normal_words(text or "")
                    for p in asked:
                        n = p["kept_at"]
                        near = words[max(0, n - AROUND):n] if p["side"] < 0 else words[n:n + AROUND]
                        out.append((doc_id, n, p["side"], b" ".join(near)))
                columns = zip(*out) if out else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    ["kept_id", "kept_at", "side", "around"])

    asked = places.distinct().groupBy("kept_id").agg(F.collect_list(F.struct("kept_at", "side")).alias("asked"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("kept_id"), "text").join(asked, "kept_id").dropDuplicates(["kept_id"])
    return texts.select("kept_id", "text", "asked").mapInArrow(read, "kept_id bigint, kept_at int, side int, around binary")


def stretches(words: list[bytes], matches: list[dict], least: int) -> list[tuple[int, int]]:
    """First word and word after the last of every repeated stretch of ``least`` words or more.

    A match is a row of repeated units. With a ``side`` it also has the words
    ``around`` its kept occurrence there, by which it is extended.
    """
    found = []
    for m in matches:
        start, end = m["start"], m["end"]
        if m["side"] < 0:
            for word in reversed(m["around"].split()):
                if not start or words[start - 1] != word:
                    break
                start -= 1
        elif m["side"] > 0:
            for word in m["around"].split():
                if end >= len(words) or words[end] != word:
                    break
                end += 1
        found.append((start, end))
    out = []
    for start, end in sorted(found):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out if b - a >= least and b <= len(words)]


def remove_repeats(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``.

    A passage goes if it occurred before, in a document of smaller ``doc_id`` or
    earlier in this one, and if it has at least ``least_words`` words. It is found by
    a whole unit in it, about nine words, and reaches as far as the words are the
    same. Adds ``removed``, the code point offsets of the passages in the original
    text, ``start`` inclusive, ``end`` exclusive; it is empty where nothing went, and
    the text is then unchanged. All rows stay, null
    texts as they are; a document of nothing but repeats is left with an empty text.
    Rows that repeat a ``doc_id`` count as one document and lose the same passages.
    """
    seen = materialize(hashed_units(docs))
    place = F.struct("doc_id", "start")
    first = seen.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
    repeated = seen.join(materialize(first.select("digest", "first")), "digest").filter(place > F.col("first")).select(
        "doc_id", "start", "end", F.col("first.doc_id").alias("kept_id"), F.col("first.start").alias("kept_at"))
    # units that follow each other, and whose kept occurrences do too, are one match
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    shift = (F.col("kept_at") - F.col("start")).alias("shift")
    goes_on = F.lag(F.struct("end", "kept_id", shift)).over(order).eqNullSafe(F.struct(F.col("start").alias("end"), "kept_id", shift))
    numbered = repeated.filter("doc_id IS NOT NULL").repartition("doc_id").distinct().withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn(
        "number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rows = materialize(numbered.groupBy("doc_id", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("kept_id").alias("kept_id"), F.min("kept_at").alias("kept_at")))
    # only units at the end of a line have so few words that they match by chance; any passage has longer ones
    long = rows.filter(F.col("end") - F.col("start") > REACH)
    opening = long.filter("start > 0 AND kept_at > 0").select("doc_id", "start", "end", "kept_id", "kept_at", F.lit(-1).alias("side"))
    closing = long.select("doc_id", "start", "end", "kept_id", (F.col("kept_at") + F.col("end") - F.col("start")).alias("kept_at"), F.lit(1).alias("side"))
    ends = opening.union(closing)
    near = surroundings(docs, ends.select("kept_id", "kept_at", "side")).filter(F.length("around") > 0)
    extended = ends.join(near, ["kept_id", "kept_at", "side"]).select("doc_id", "start", "end", "side", "around")
    matches = rows.select("doc_id", "start", "end", F.lit(0).alias("side"), F.lit(None).cast("binary").alias("around")).union(extended)
    found = matches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "side", "around")).alias("_matches"))
    joined = docs.drop("removed").join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left").drop("_id")
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType([*joined.drop("_matches").schema, T.StructField("removed", spans)])
    return joined.select(*schema.fieldNames()[:-1], "_matches").mapInArrow(_cutter(least_words, schema), schema)


def _cutter(least_words: int, schema: T.StructType):
    at = schema.fieldNames().index("text")
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, found in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                text, found, spans = text.as_py(), found.as_py(), []
                if text and found and (runs := stretches(normal_words(text), found, least_words)):
                    places = [m.span() for m in WORD.finditer(text)]
                    spans = [(places[a][0], places[b - 1][1]) for a, b in runs]
                texts.append(without(text, spans))
                removed.append([{"start": a, "end": b} for a, b in spans])
            columns = [*batch.columns[:-1], pa.array(removed, span)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return cut


def without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the spans, and without the white space before each."""
    if not spans:
        return text
    left, at = [], 0
    for start, end in spans:
        left.append(text[at:start].rstrip())
        at = end
    return "".join([*left, text[at:]]).strip()
