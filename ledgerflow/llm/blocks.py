"""Comparing all rows that share a key, in blocks of bounded size.

Near-duplicate search compares the rows of each candidate bucket with each
other. A bucket may hold a large share of all rows, so it is never gathered
whole: its rows are dealt over tiles, and each pair of tiles becomes one block
of at most about two tiles of rows. Every pair of rows meets in exactly one
block, and only a spanning forest of the pairs that link leaves a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sinks.checkpoints import materialize


def tiled(rows: DataFrame, keys: Sequence[str], unique: str, tile_rows: int) -> DataFrame:
    """``rows`` dealt into blocks and sorted by block, ready for :func:`whole_groups`.

    Adds ``tile`` (the row's own tile) and ``lo``/``hi`` (the pair of tiles
    that the block compares). ``unique`` names a column that differs between
    the rows of a key. A key of up to ``tile_rows`` rows is one block; a larger
    one with k tiles is copied k times, once for each pair its tile is in.
    """
    crowded = materialize(
        rows.groupBy(*keys).count().filter(F.col("count") > tile_rows)
        .select(*keys, F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")))
    dealt = rows.join(crowded, list(keys), "left").withColumn(
        "tile", F.coalesce(F.pmod(F.xxhash64(unique), F.col("tiles")), F.lit(0)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    paired = dealt.withColumn("other", other).withColumns({
        "lo": F.least("tile", "other"), "hi": F.greatest("tile", "other")}).drop("tiles", "other")
    return paired.repartition(*keys, "lo", "hi").sortWithinPartitions(*keys, "lo", "hi")


def whole_groups(frames: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Groups of two or more rows of equal ``keys`` from a sorted stream of frames."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        starts = _starts(frame, keys)
        yield from _cut(frame, starts)
        rest = frame.iloc[starts[-1]:] if len(starts) else None
    if rest is not None and len(rest) > 1:
        yield rest.reset_index(drop=True)


def _starts(frame: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    new = np.ones(len(frame), bool)
    if len(frame):
        new[1:] = np.logical_or.reduce(
            [frame[k].to_numpy()[1:] != frame[k].to_numpy()[:-1] for k in keys])
    return np.flatnonzero(new)


def _cut(frame: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
    """All groups but the last, which may go on in the next frame."""
    for i in np.flatnonzero(np.diff(starts) > 1):
        yield frame.iloc[starts[i]:starts[i + 1]].reset_index(drop=True)


def comparable(tile: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Which pairs (row, column) of a block it has to compare, each once."""
    upper = np.triu(np.ones((len(tile), len(tile)), bool), 1)
    return upper if lo == hi else upper & (tile[:, None] != tile[None, :])


def forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row that the links connect it with."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
        if (label == before).all():
            return label
