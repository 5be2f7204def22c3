"""Readers for the extraction feeds and lookup tables.

Every table is read with its registry schema, never inferred, so a feed
whose files drift from the registry fails at the scan instead of producing
silently retyped columns. Reads are lazy: filters and projections applied
later reach the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import FEED_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed or lookup table stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(root, name))


class Feeds:
    """Lazy access to the tables of one extract folder: ``Feeds(spark, root).doc_headers``.

    With ``until_batch`` the run-based feeds show only the runs up to that id,
    which is the state the extract had after that run landed.
    """

    def __init__(self, spark: SparkSession, root: str, until_batch: int | None = None):
        self.spark = spark
        self.root = root
        self.until_batch = until_batch
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_feed(self.spark, self.root, name)
            if self.until_batch is not None and "batch_id" in df.columns:
                df = df.filter(f"batch_id <= {int(self.until_batch)}")
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEED_SCHEMAS:
            raise AttributeError(name)
        return self[name]


def feed_pattern(root: str, feed: str) -> str:
    """A glob matching a feed's files, as a file stream source expects.

    It matches ``<feed>.parquet`` whether that is one file or a folder of
    files, and the same pattern picks up new files landing under it.
    """
    return f"{root.rstrip('/')}/{feed}.parque[t]"
