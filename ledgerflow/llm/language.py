"""Language identification by a convolutional network over bytes.

A text is cut into windows of a fixed length. Filters two to five bytes wide slide over
each window, the strongest answer of every filter counts, and a softmax layer turns
these into one probability for each language. The network is written and trained in
numpy. A text's language is the one with the greatest probability over all its windows,
weighted by their bytes, so long texts count as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDTHS, FILTERS_EACH, DIMENSIONS, WINDOW, BATCH = (2, 3, 4, 5), 16, 8, 128, 256
WIDEST = max(WIDTHS)
STEP = WINDOW - WIDEST + 1  # windows overlap, so every place for a filter is in one of them
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """Languages and weights: bytes to vectors, vectors to filter answers, answers to languages."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def places(self, windows: np.ndarray) -> np.ndarray:
        """The vectors under the filters at each place of each window: (windows, places, widest * dimensions)."""
        seen = self.vectors[windows]
        places = np.lib.stride_tricks.sliding_window_view(seen, WIDEST, axis=1).transpose(0, 1, 3, 2)
        return places.reshape(len(windows), STEP, WIDEST * DIMENSIONS)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        answers = (self.places(windows) @ self.filters).max(axis=1) + self.bias
        return softmax(np.maximum(answers, 0) @ self.output + self.output_bias)

    def judge(self, texts: Sequence[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its probability for each text; ``und`` and 0 without a letter or without known languages."""
        counted = [t is not None and bool(self.languages) and LETTER.search(t) is not None for t in texts]
        cuts = [windows(t.encode("utf-8", "replace")) for t, c in zip(texts, counted) if c]
        every = np.concatenate([c[0] for c in cuts]) if cuts else np.zeros((0, WINDOW), np.uint8)
        weight = np.concatenate([c[1] for c in cuts]) if cuts else np.zeros(0)
        found = [self.probabilities(every[i:i + BATCH]) for i in range(0, len(every), BATCH)]
        ends = np.cumsum([len(c[1]) for c in cuts], dtype=np.int64)
        scores = iter(np.add.reduceat(np.concatenate(found) * weight[:, None], ends - [len(c[1]) for c in cuts]) if cuts else ())
        for c in counted:
            score = next(scores) if c else None
            yield (self.languages[int(score.argmax())], min(1.0, float(score.max() / score.sum()))) if c else (UNKNOWN, 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``data``, A-Z in lower case, as overlapping windows of ``WINDOW`` bytes, padded with zeros, and how many new bytes each holds."""
    n = max(1, -(-len(data) // STEP))
    padded = np.zeros((n - 1) * STEP + WINDOW, np.uint8)
    padded[:len(data)] = np.frombuffer(data.lower(), np.uint8)
    return (np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP],
            np.minimum(STEP, len(data) - STEP * np.arange(n)).astype(np.float32))


def train(texts: Sequence[str], languages: Sequence[str], passes: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """A network trained on short labelled texts by gradient descent with adapted steps (Adam).

    Half of the windows are cut short at random, so that texts of a few words are
    learnt as well. All languages weigh the same.
    """
    known = tuple(sorted(set(languages)))
    rng = np.random.default_rng(seed)
    mask = np.concatenate([np.repeat(np.arange(WIDEST) < w, DIMENSIONS)[:, None].repeat(FILTERS_EACH, 1) for w in WIDTHS], 1)
    n_filters = mask.shape[1]
    weights = [w.astype(np.float32) for w in (
        rng.normal(0, 0.5, (256, DIMENSIONS)), rng.normal(0, 0.2, mask.shape) * mask, np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, len(known))), np.zeros(len(known)))]
    weights[0][0] = 0  # padding
    net = ByteNetwork(known, *weights)
    if len(known) < 2:
        return net
    x = np.concatenate([windows(t.encode("utf-8", "replace")[:WINDOW])[0][:1] for t in texts])
    y = np.searchsorted(known, languages)
    importance = (len(y) / len(known) / np.bincount(y))[y].astype(np.float32)
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for done in range(passes):
        order = rng.permutation(len(x))
        for batch in (order[i:i + 64] for i in range(0, len(order), 64)):
            seen = x[batch].copy()
            lengths = np.where(rng.random(len(batch)) < 0.5, rng.integers(4, WINDOW, len(batch)), WINDOW)
            seen[np.arange(WINDOW) >= lengths[:, None]] = 0
            step += 1
            for i, g in enumerate(gradients(net, seen, y[batch], importance[batch], mask)):
                means[i] += 0.1 * (g - means[i])
                squares[i] += 0.001 * (g * g - squares[i])
                weights[i] -= rate * (1 - done / passes) * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    return net


def gradients(net: ByteNetwork, seen: np.ndarray, y: np.ndarray, importance: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    """Slope of the weighted cross-entropy for each of the network's weights."""
    n = np.arange(len(seen))
    places = net.places(seen)
    answers = places @ net.filters
    best = answers.argmax(axis=1)  # only the place of a filter's strongest answer learns
    strongest = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0] + net.bias, 0)
    error = softmax(strongest @ net.output + net.output_bias)
    error[n, y] -= 1
    error *= importance[:, None] / len(seen)
    back = (error @ net.output.T) * (strongest > 0)
    under = places[n[:, None], best]
    vectors = np.zeros_like(net.vectors)
    to_bytes = (back[:, :, None] * net.filters.T).reshape(*back.shape, WIDEST, DIMENSIONS)
    np.add.at(vectors, seen[n[:, None, None], best[:, :, None] + np.arange(WIDEST)], to_bytes)
    vectors[0] = 0
    return [vectors, np.einsum("nf,nfd->df", back, under) * mask, back.sum(0), strongest.T @ error, error.sum(0)]


def fit(docs: DataFrame, most: int = 1500, languages: int = 200) -> ByteNetwork:
    """A network from the ``text`` and ``lang`` of ``docs``.

    Training is bounded: about ``most`` different texts of each of the ``languages``
    most frequent languages, chosen by a hash, with one passage from anywhere in each
    text. Rows without a language or without a letter in the passage are left out.
    """
    docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    known = docs.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("count")).orderBy(F.desc("count"), "lang").limit(languages)
    share = known.select("lang", (F.lit(float(most)) / F.col("count")).alias("share"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.hash("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    passages = docs.select("lang", "text").join(F.broadcast(share), "lang").filter(chance < F.col("share")).select(
        "lang", F.substring("text", start, F.lit(WINDOW)).alias("passage")).distinct()
    rows = sorted((r["lang"], r["passage"]) for r in passages.collect() if LETTER.search(r["passage"]))
    return train([p for _, p in rows], [lang for lang, _ in rows])


def identify(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred``, the language of the whole ``text``, and ``score``, its probability.

    Texts that are null, empty or without a letter get ``und`` and 0. Columns of the same names are replaced.
    """
    rest = docs.drop("lang_pred", "score")
    schema = T.StructType([*rest.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    at = rest.columns.index("text")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                found = list(net.judge(part.column(at).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([f[0] for f in found], pa.string()),
                                                  pa.array([f[1] for f in found], pa.float64())], schema.fieldNames())

    return rest.mapInArrow(judged, schema)
