"""Embedding columns in packed form: one binary value of native floats per vector."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def usable(vector: str):
    """Condition: the vector is not null or empty, all components are finite and one isn't zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def packed(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The usable rows with their vector as float64 bytes in ``vec`` and its length in ``dim``."""
    kept = [c for c in rows.columns if c != vector]
    fields = [*[rows.schema[c] for c in kept], T.StructField("dim", T.IntegerType()),
              T.StructField("vec", T.BinaryType())]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            values = np.asarray(column.flatten(), np.float64)
            ends = np.cumsum(np.asarray(column.value_lengths(), np.int64))
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array((ends - starts).astype(np.int32)),
                 pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                [f.name for f in fields])

    return rows.filter(usable(vector)).select(*kept, F.col(vector).cast("array<double>")).mapInArrow(
        pack, T.StructType(fields))


def unpacked(vecs) -> np.ndarray:
    """Packed vectors of one length as the rows of a float64 matrix."""
    return np.frombuffer(b"".join(vecs), np.float64).reshape(len(vecs), -1)


def by_length(dims: np.ndarray, vecs: np.ndarray, apply: Callable[[np.ndarray], np.ndarray]) -> list:
    """``apply`` to the matrix of each vector length; one result per vector, in order."""
    out = [None] * len(vecs)
    for dim in np.unique(dims):
        at = np.flatnonzero(dims == dim)
        for i, row in zip(at, apply(unpacked(vecs[at]))):
            out[i] = row
    return out
