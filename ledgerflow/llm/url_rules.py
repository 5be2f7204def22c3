"""Allowing and blocking urls by host and path, through a sorted array of digests.

Rules are stored as sorted 64-bit xxHash digests of ``host + path`` beside the
strings themselves. The arrays are files that Spark hands to every machine and
that tasks map into memory, so all workers of a machine share one copy. A url is
looked up under each parent domain and each path length that rules have, by
vectorised binary search, and a hit counts only if the stored string is equal.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Rule = tuple[str, str, str]


class RuleArray:
    """Rules in memory-mapped files of one folder; ``digest`` can be replaced to test collisions."""

    def __init__(self, folder: str | Path, name: str, digest=xxhash.xxh64_intdigest):
        self.digests, self.ends, self.verdicts, self.lengths = (
            np.load(Path(folder) / f"{name}-{part}.npy", mmap_mode="r") for part in ("digests", "ends", "verdicts", "lengths"))
        self.strings = np.load(Path(folder) / f"{name}-strings.npy", mmap_mode="r")
        self.digest = digest

    @staticmethod
    def write(rules: Sequence[Rule], folder: str | Path, name: str, digest=xxhash.xxh64_intdigest) -> list[Path]:
        """Write ``(host, path, verdict)`` rules; the last of two equal ones counts."""
        last = {(host, path): verdict for host, path, verdict in rules}
        keyed = sorted((digest(host + path), f"{host}{path}".encode(), len(path), verdict) for (host, path), verdict in last.items())
        parts = {
            "digests": np.array([k[0] for k in keyed], np.uint64),
            "ends": np.cumsum([0, *[len(k[1]) for k in keyed]]),
            "verdicts": np.array([k[3] == "allow" for k in keyed], bool),
            "lengths": np.unique(np.array([k[2] for k in keyed], np.int64)),
            "strings": np.frombuffer(b"".join(k[1] for k in keyed), np.uint8),
        }
        files = []
        for part, values in parts.items():
            files.append(Path(folder) / f"{name}-{part}.npy")
            np.save(files[-1], values)
        return files

    def find(self, keys: list[str]) -> np.ndarray:
        """Number of the rule with each key, or -1."""
        digests = np.array([self.digest(k) for k in keys], np.uint64)
        at, found = np.searchsorted(self.digests, digests), np.full(len(keys), -1)
        while True:
            # equal digests stand side by side; step on while the string differs
            same = np.flatnonzero((at < len(self.digests)) & (found < 0))
            same = same[self.digests[at[same]] == digests[same]]
            if not len(same):
                return found
            for i in same:
                if self.strings[self.ends[at[i]]:self.ends[at[i] + 1]].tobytes() == keys[i].encode():
                    found[i] = at[i]
            at[same] += 1

    def text(self, rule: int) -> str:
        return self.strings[self.ends[rule]:self.ends[rule + 1]].tobytes().decode()


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(hosts: Sequence[str], paths: Sequence[str], rules: RuleArray) -> np.ndarray:
    """Number of the longest rule that fits each url, or -1."""
    keys, owner = [], []
    for i, (host, path) in enumerate(zip(hosts, paths)):
        labels = host.split(".")
        heads = [path[:n] for n in rules.lengths.tolist() if n <= len(path)]
        for j in range(len(labels) if host else 0):
            parent = ".".join(labels[j:])
            keys += [parent + head for head in heads]
            owner += [i] * len(heads)
    best, length = np.full(len(hosts), -1), np.zeros(len(hosts), np.int64)
    found = rules.find(keys) if keys else np.empty(0, np.int64)
    for k in np.flatnonzero(found >= 0):
        if len(keys[k]) > length[owner[k]]:
            best[owner[k]], length[owner[k]] = found[k], len(keys[k])
    return best


def filter_urls(rows: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    A rule ``(host, path, verdict)`` fits its host and all subdomains if the url's
    path starts with the rule's; the longest wins. ``rule`` is its host and path,
    null if none fits; ``verdict`` is then ``otherwise``. Null urls and urls without
    ``://`` have an empty host and fit no rule. The rules are written once on the
    driver and sent as files, so they must fit its disk, not its memory.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    for file in RuleArray.write(rules, tempfile.mkdtemp(prefix="url-rules-"), name):
        rows.sparkSession.sparkContext.addFile(str(file))
    parsed = rows.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})

    schema = T.StructType([*parsed.schema, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    at = [schema.fieldNames().index(c) for c in ("host", "path")]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = RuleArray(SparkFiles.getRootDirectory(), name)
        for batch in batches:
            found = judge(*[batch.column(i).to_pylist() for i in at], array)
            rule = [array.text(r) if r >= 0 else None for r in found]
            verdict = [("block", "allow")[int(array.verdicts[r])] if r >= 0 else otherwise for r in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             schema.fieldNames())

    return parsed.mapInArrow(judged, schema)
