"""Near-duplicate documents by SimHash, candidates pruned along a ring of segments.

Each document gets a 64-bit fingerprint of its word shingles; fingerprints
that differ in few bits link, and linked documents form classes.

The fingerprint is cut into ``max_bits + 1`` segments laid in a ring. If two
fingerprints differ in at most ``max_bits`` bits, then some segment starts a
chain in which, for every length l, the first l segments together differ in at
most ``l * max_bits / segments`` bits. The first of them must so be equal: it
is the key on which fingerprints meet. The longer chains are checked next, and
only pairs that hold all budgets get the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import comparable, forest, tiled, whole_groups
from ledgerflow.llm.components import connected_components
from ledgerflow.sinks.checkpoints import materialize

BITS = 64
HASH_SEED = 42
TILE_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned integer; 0 if it has no words.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    A text of fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    heads = [words[i:] for i in range(shingle_words)]
    shingles = map(b" ".join, zip(*heads)) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], ">u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8)).reshape(-1, BITS).sum(0, np.int64)
               for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, fingerprint bigint")


def ring_segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment."""
    cuts = np.linspace(0, BITS, max_bits + 2).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(cuts, cuts[1:])]


def holds_budgets(differing: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Pairs whose chain from segment ``start`` stays within its proportional budgets.

    ``differing`` holds the XOR of each pair. The whole ring is the last chain,
    so what is left also passed the full Hamming check.
    """
    ring = ring_segments(max_bits)
    spent, held = np.zeros(differing.shape, np.int64), np.ones(differing.shape, bool)
    for length in range(1, len(ring) + 1):
        low, width = ring[(start + length - 1) % len(ring)]
        mask = np.uint64(((1 << width) - 1) << low)
        spent += np.bitwise_count(differing & mask)
        held &= spent * len(ring) <= length * max_bits
    return held


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` holds distinct values of ``fingerprint``. From each block leaves
    a spanning forest, so a crowd of near copies costs one link for each.
    """
    keys = ["segment", "value"]
    parts = F.array(*[
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("fingerprint", low)
                 .bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for i, (low, width) in enumerate(ring_segments(max_bits))])
    rows = prints.select("fingerprint", F.inline(parts))

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_groups(frames, [*keys, "lo", "hi"]):
            bits = block["fingerprint"].to_numpy().view(np.uint64)
            i, j = np.nonzero(comparable(block["tile"].to_numpy(), block["lo"][0], block["hi"][0]))
            near = holds_budgets(bits[i] ^ bits[j], int(block["segment"][0]), max_bits)
            first = forest(len(bits), i[near], j[near])
            moved = np.flatnonzero(first != np.arange(len(bits)))
            if len(moved):
                own = block["fingerprint"].to_numpy()
                yield pd.DataFrame({"a": own[moved], "b": own[first[moved]]})

    return tiled(rows, keys, "fingerprint", TILE_ROWS).mapInPandas(linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its ``fingerprint`` and the class it belongs to.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` reachable over links, its own if it has none. Documents
    without words, null texts included, have fingerprint zero and link like any
    other. A repeated ``doc_id`` keeps its rows. Other columns are ignored, and
    an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    classes = connected_components(links(distinct, max_bits))
    # the component of fingerprints is named by the smallest document in it
    placed = distinct.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    placed = materialize(placed)
    named = materialize(placed.groupBy("component").agg(F.min("first_id").alias("component_id")))
    owners = materialize(placed.join(named, "component").select("fingerprint", "component_id"))
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")
