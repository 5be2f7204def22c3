"""Near-duplicate embeddings by random-hyperplane hashing.

Every vector is hashed in several tables; a table's key is the side of each of
its random hyperplanes that the vector lies on. Vectors that share a key in
some table are compared by exact cosine, and the links form classes.

Keys grow by one bit when the number of vectors doubles, so a bucket of
unrelated vectors keeps its size, and the number of tables follows from the
wanted recall at the threshold: two vectors at angle t agree on a hyperplane
with probability 1 - t / pi.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import comparable, forest, tiled, whole_groups
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.vectors import by_length, packed, unpacked, usable
from ledgerflow.sinks.checkpoints import materialize

BUCKET_ROWS = 256
TILE_ROWS = 1024


def plan_tables(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """(bits of a key, number of tables) for so many vectors."""
    bits = min(62, max(4, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def sign_keys(matrix: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """Key of each row in each table."""
    planes = np.random.default_rng(seed).standard_normal((matrix.shape[1], tables * bits))
    sides = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def links(vectors: DataFrame, threshold: float, bits: int, tables: int, seed: int) -> DataFrame:
    """Links between distinct vectors, found in at least one table and verified.

    ``vectors`` has ``vec_id``, ``dim``, ``vec`` and ``copies``. Each row of the
    result holds a vector ``a``, ``n_links`` that one block found for it, copies
    counted, and ``b``, an earlier vector that the block connects it with (null
    if it is the first). A pair that meets in several tables counts in the first.
    """

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["signs"] = by_length(frame["dim"].to_numpy(), frame["vec"].to_numpy(),
                                       lambda m: sign_keys(m, bits, tables, seed))
            yield frame

    base = "vec_id bigint, dim int, vec binary, copies bigint"
    keys = ["dim", "table", "value"]
    rows = vectors.select("vec_id", "dim", "vec", "copies").mapInPandas(
        hashed, f"{base}, signs array<bigint>").select("*", F.posexplode("signs").alias("table", "value"))

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_groups(frames, [*keys, "lo", "hi"]):
            units = unpacked(block["vec"].to_numpy())
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            near = units @ units.T >= threshold
            i, j = np.nonzero(near & comparable(block["tile"].to_numpy(), block["lo"][0], block["hi"][0]))
            if not len(i):
                continue
            ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
            signs, table = np.stack(block["signs"].to_numpy()), int(block["table"][0])
            new = np.ones(len(i), bool)
            for earlier in range(table):
                new &= signs[i, earlier] != signs[j, earlier]
            i, j = i[new], j[new]
            found = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            first = forest(len(ids), i, j)
            at = np.flatnonzero(found)
            other = pd.array(ids[first[at]], "Int64")
            other[first[at] == at] = pd.NA
            yield pd.DataFrame({"a": ids[at], "b": other, "n_links": found[at].astype(np.int64)})

    return tiled(rows, keys, "vec_id", TILE_ROWS).mapInPandas(linked, "a bigint, b bigint, n_links bigint")


def near_duplicates(rows: DataFrame, threshold: float = 0.9, recall: float = 0.999, seed: int = 7) -> DataFrame:
    """Every vector with its number of links and its class.

    ``rows`` has ``vec_id`` (a bigint) and ``embedding``; other columns are ignored.
    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of at least
    ``threshold``; a pair at the threshold is found with probability ``recall``,
    a closer one is likelier found), ``component_id`` (smallest ``vec_id``
    reachable over links) and ``kept`` (the vector has that id). Equal vectors
    are compared once. Vectors that are null, empty, zero or hold null or
    non-finite components, and vectors of different lengths, don't link. An
    empty table gives an empty result.
    """
    vectors = materialize(packed(rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")))
    distinct = materialize(vectors.groupBy("dim", "vec").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    bits, tables = plan_tables(distinct.count(), threshold, recall)
    found = materialize(links(distinct, threshold, bits, tables, seed))
    classes = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n_links").alias("found"))
    placed = materialize(distinct.join(counts, F.col("vec_id") == F.col("a"), "left")
                         .join(classes, F.col("vec_id") == F.col("node"), "left")
                         .select("dim", "vec", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                 F.coalesce("component", "vec_id").alias("component_id")))
    linked = vectors.join(placed, ["dim", "vec"]).select("vec_id", "n_links", "component_id")
    alone = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").filter(
        ~F.coalesce(usable("embedding"), F.lit(False))).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
