"""Text quality from compression against labelled examples.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text compresses better with the dictionary whose texts it
resembles; the difference of the two compressed sizes, divided by their sum, is
calibrated to a probability on labelled texts that the dictionaries haven't seen.

A text is compressed in small pieces, each on its own, so that a long text is
compared with the dictionaries throughout and not with its own beginning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES, LEVEL = 256, 3


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the calibration's slope and offset."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """A model with its compressors, to be made once per task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.compress = []
        for content in (model.good, model.bad):
            shared = zstandard.ZstdCompressionDict(content)
            shared.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False).compress)

    def difference(self, text: str | None) -> float:
        """How much better the good dictionary compresses, between -1 and 1; 0 for an empty text."""
        pieces = cut(text)
        good, bad = (sum(len(c(p)) for p in pieces) for c in self.compress)
        return (bad - good) / (bad + good) if pieces else 0.0

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        x = self.model.slope * self.difference(text) + self.model.offset
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def cut(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def dictionary(texts: Sequence[str], size: int, each: int = 8) -> bytes:
    """A dictionary trained on about ``each`` pieces from all over each text.

    Too few texts to train on serve as a dictionary themselves.
    """
    samples = [p for pieces in map(cut, texts) for p in pieces[::max(1, len(pieces) // each)]]
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:size].ljust(8, b"\n")


def calibrated(differences: np.ndarray, labels: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled differences, by Newton's method.

    Both labels weigh the same, and a light penalty keeps the slope finite.
    """
    scale = float(np.abs(differences).max()) or 1.0
    x = np.stack([differences / scale, np.ones(len(labels))], 1)
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
    w, penalty = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (p - labels)) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, most: int = 4000, size: int = 1 << 16, longest: int = 100_000) -> QualityModel:
    """A model from the ``text`` of ``docs`` and their ``quality`` in ``labels`` (1 good, 0 bad), by ``doc_id``.

    Training is bounded: up to ``most`` rows of each label are used, those whose
    hashed ``doc_id`` comes first, and no texts of over ``longest`` characters. Two
    thirds make the dictionaries of ``size`` bytes, the rest calibrates. Null and
    empty texts and other labels are left out. If a label has no texts, every text
    gets the other label.
    """
    turn = F.xxhash64("doc_id")
    good, bad = (
        [r["text"] for r in docs.select("doc_id", "text").join(
            F.broadcast(labels.filter(F.col("quality") == q).select("doc_id").orderBy(turn, "doc_id").limit(most)), "doc_id")
         .filter(F.length("text").between(1, longest)).orderBy(turn, "doc_id", "text").limit(most).collect()]
        for q in (1, 0))
    if not good or not bad:
        return QualityModel(b"\n" * 8, b"\n" * 8, 0.0, 20.0 if good else -20.0 if bad else 0.0)

    def learn(texts: list[str]) -> list[str]:
        return [t for i, t in enumerate(texts) if i % 3] or texts

    model = QualityModel(dictionary(learn(good), size), dictionary(learn(bad), size))
    scorer = model.scorer()
    differences = np.array([scorer.difference(t) for t in good[::3] + bad[::3]])
    labels = np.array([1] * len(good[::3]) + [0] * len(bad[::3]))
    return QualityModel(model.good, model.bad, *calibrated(differences, labels))


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is good; whole texts count.

    Null and empty texts get the calibration's neutral score. A column named
    ``score`` is replaced.
    """
    schema = docs.drop("score").withColumn("score", F.lit(0.0)).schema
    at = schema.fieldNames().index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = pa.array([scorer.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], schema.fieldNames())

    return docs.drop("score").mapInArrow(scored, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every third document by the checksum of its id, kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1
