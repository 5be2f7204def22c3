"""Nearest neighbours over shifted space-filling curves.

Vectors are projected to a few dimensions and laid along several Hilbert
curves, each with its own rotation and shift. Spark range-partitions them by
curve position; the vectors next to a query on any curve are its first
candidates, reranked by exact distance.

Where vectors have no structure that few dimensions can hold, neighbours on the
curves alone miss true ones. The k-th distance found there is though an upper
bound, so a second pass completes the answer: vectors are packed along the
first curve into compact blocks with a centre and radius, and a query visits
the blocks that can hold something nearer. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import by_length, packed, unpacked
from ledgerflow.sinks.checkpoints import materialize

PROJECTED, DEPTH = 8, 7  # 56 bits of curve position
BLOCK_ROWS = 1024


def hilbert_position(cells: np.ndarray, depth: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below ``2 ** depth``.

    Coordinates are turned into the curve's transposed index by undoing, from
    the highest bit down, the reflections and exchanges of each sub-cube; the
    index then interleaves their bits.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(depth - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(dims):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(depth - 1, 0, -1):
        flip = np.where(x[-1] & (1 << level), flip ^ ((1 << level) - 1), flip)
    x ^= flip
    position = np.zeros_like(x[0])
    for level in range(depth - 1, -1, -1):
        for i in range(dims):
            position = position << 1 | (x[i] >> level) & 1
    return position


def curve_positions(matrix: np.ndarray, curves: int, seed: int) -> np.ndarray:
    """Position of each vector's direction on each curve."""
    rng = np.random.default_rng(seed)
    units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    out = np.empty((len(units), curves), np.int64)
    for c in range(curves):
        # projections of unit vectors spread by about 1 / sqrt(dim); three spreads fill the grid
        flat = units @ rng.standard_normal((units.shape[1], PROJECTED)) / 6 + rng.random(PROJECTED) / 4 + 0.375
        out[:, c] = hilbert_position(np.clip(flat * 2 ** DEPTH, 0, 2 ** DEPTH - 1), DEPTH)
    return out


def _distances(query: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(((matrix - query) ** 2).sum(1))


def neighbours_on_curves(placed: DataFrame, k: int, reach: int) -> DataFrame:
    """For each query, the ``k`` nearest among ``reach`` vectors to each side of it on each curve.

    ``placed`` has ``vec_id``, ``dim``, ``vec``, ``is_query``, ``curve`` and
    ``position``. Where a range partition ends, the window ends too.
    """

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        behind = None  # rows still in reach of the next ones, and how many of them are done
        done = 0
        for frame in _with_end(frames):
            last = frame is None
            rows = behind if last else frame if behind is None else pd.concat([behind, frame], ignore_index=True)
            if rows is None:
                return
            ready = len(rows) if last else max(done, len(rows) - reach)
            yield _window_hits(rows, done, ready, k, reach)
            cut = max(0, ready - reach)
            behind, done = rows.iloc[cut:].reset_index(drop=True), ready - cut

    return placed.repartitionByRange("curve", "dim", "position", "vec_id").sortWithinPartitions(
        "curve", "dim", "position", "vec_id").mapInPandas(near, HIT)


HIT = "query_id bigint, vec_id bigint, score double"


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None


def _window_hits(rows: pd.DataFrame, start: int, stop: int, k: int, reach: int) -> pd.DataFrame:
    ids, curve, dim = (rows[c].to_numpy() for c in ("vec_id", "curve", "dim"))
    vecs, out = rows["vec"].to_numpy(), []
    for q in np.flatnonzero(rows["is_query"].to_numpy()[start:stop]) + start:
        at = np.arange(max(0, q - reach), min(len(ids), q + reach + 1))
        at = at[(ids[at] != ids[q]) & (curve[at] == curve[q]) & (dim[at] == dim[q])]
        if len(at):
            far = _distances(np.frombuffer(vecs[q]), unpacked(vecs[at]))
            best = np.lexsort((ids[at], far))[:k]
            out.append(pd.DataFrame({"query_id": ids[q], "vec_id": ids[at][best], "score": far[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
        {"query_id": "int64", "vec_id": "int64"})


def _nearest(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def packed_rows(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Runs of up to ``BLOCK_ROWS`` sorted rows of one vector length, each as one row.

    ``columns`` names fixed-width columns and their numpy types; they and
    ``vec`` become binary columns.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, same in frame.groupby("dim"):
                for i in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[i:i + BLOCK_ROWS]
                    yield pd.DataFrame({"dim": [dim], "vecs": [b"".join(part["vec"])]} | {
                        c: [part[c].to_numpy(kind).tobytes()] for c, kind in columns.items()})

    return rows.mapInPandas(pack, "dim int, vecs binary" + "".join(f", {c} binary" for c in columns))


def completed(placed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Every vector at most ``bound`` away from a query, up to ``k`` for each query and block.

    ``queries`` has ``query_id``, ``dim``, ``vec`` and ``bound``. Queries travel
    in packs, and every block of vectors meets every pack once.
    """
    order = ["dim", "position", "vec_id"]
    along = placed.filter("curve = 0").repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = packed_rows(along, {"vec_id": "int64"})
    packs = materialize(packed_rows(queries, {"query_id": "int64", "bound": "float64"}).select(
        "*", F.monotonically_increasing_id().alias("pack_id")))
    numbered = materialize(packs.select(
        F.col("dim"), "pack_id", F.row_number().over(Window.partitionBy("dim").orderBy("pack_id")).alias("pack")))
    packs = packs.drop("dim").join(numbered, "pack_id").withColumnRenamed("vecs", "query_vecs")
    most = numbered.agg(F.max("pack")).first()[0] or 0
    if not most:
        return placed.sparkSession.createDataFrame([], HIT)
    met = blocks.withColumn("pack", F.explode(F.sequence(F.lit(1), F.lit(most)))).join(packs, ["dim", "pack"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                found = _within(np.frombuffer(r.query_id, np.int64), np.frombuffer(r.query_vecs).reshape(-1, r.dim),
                                np.frombuffer(r.bound), np.frombuffer(r.vec_id, np.int64),
                                np.frombuffer(r.vecs).reshape(-1, r.dim), k)
                if found is not None:
                    yield found

    return met.select("dim", "query_id", "query_vecs", "bound", "vec_id", "vecs").mapInPandas(search, HIT)


def _within(query_ids, queries, bounds, ids, matrix, k) -> pd.DataFrame | None:
    centre = matrix.mean(0)
    radius = _distances(centre, matrix).max()
    slack = 1e-9 * (1 + np.abs(matrix).max())
    near = np.flatnonzero(_distances(centre, queries) - radius <= bounds + slack)
    # squared distances by products round a little; they only choose what is measured exactly
    square = (queries[near] ** 2).sum(1)[:, None] + (matrix ** 2).sum(1) - 2 * queries[near] @ matrix.T
    room = 1e-12 * (1 + (queries[near] ** 2).sum(1)[:, None] + (matrix ** 2).sum(1))
    inside = square <= np.where(np.isinf(bounds[near]), np.inf, bounds[near] ** 2)[:, None] + 16 * room
    out = []
    for row in np.flatnonzero(inside.any(1)):
        q = near[row]
        at = np.flatnonzero(inside[row] & (ids != query_ids[q]))
        far = _distances(queries[q], matrix[at])
        best = np.lexsort((ids[at], far))[:k]
        out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[at][best], "score": far[best]}))
    return pd.concat(out) if out else None


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, curves: int = 4, reach: int = 64,
                       seed: int = 11) -> DataFrame:
    """The ``k`` nearest other vectors of every query by Euclidean distance.

    ``rows`` has ``vec_id`` (a bigint) and ``embedding``; ``is_query`` is a
    condition over its columns. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score`` (the distance in double precision), ties going to the smaller
    ``vec_id``; all candidates if there are fewer than ``k``. Rows that share
    the query's ``vec_id`` are no candidates. Vectors that are null, empty, zero
    or hold null or non-finite components take no part, and vectors are only
    compared with those of their length. An empty table gives an empty result.
    """
    vectors = packed(rows.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                                 F.coalesce(is_query, F.lit(False)).alias("is_query"), "embedding"))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["positions"] = by_length(frame["dim"].to_numpy(), frame["vec"].to_numpy(),
                                           lambda m: curve_positions(m, curves, seed))
            yield frame

    schema = "vec_id bigint, is_query boolean, dim int, vec binary, positions array<bigint>"
    index = materialize(vectors.mapInPandas(placed, schema))
    along = index.select("vec_id", "is_query", "dim", "vec", F.posexplode("positions").alias("curve", "position"))
    first = materialize(_nearest(neighbours_on_curves(along, k, reach), k))
    bounds = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.max("score")).otherwise(F.lit(math.inf)).alias("bound"))
    queries = index.filter("is_query").select(F.col("vec_id").alias("query_id"), "dim", "vec").join(
        bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(math.inf)))
    hits = first.select("query_id", "vec_id", "score").unionByName(completed(along, queries, k))
    return _nearest(hits, k).select("query_id", "rank", "vec_id", "score")
