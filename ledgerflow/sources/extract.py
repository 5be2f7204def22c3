"""Extraction from the ERP source into the landing area.

Full extracts read each source table in parallel partitions with the
registry's schema: over JDBC, split on a numeric column between its bounds,
or from files the source exported. Incremental extracts keep only header
rows changed at or after a saved mark, plus the lines delivered with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import FEED_SCHEMAS


def changed_since(
    headers: DataFrame, lines: DataFrame, version: str, mark: dt.datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Header rows whose version is at or after ``mark`` (or null), and their lines.

    With no mark everything is taken. ``>=`` keeps rows that share the mark's
    timestamp. Lines are those of the same kind, document and run as a
    selected header row; a line appears once however many headers match it
    (a semi join on the distinct selected keys).
    """
    if mark is None:
        return headers, lines
    v = F.col(version)
    picked = headers.filter(v.isNull() | (v >= F.lit(mark).cast("timestamp_ntz")))
    keys = picked.select("doc_kind", "doc_entry", "batch_id")
    return picked, lines.join(keys, ["doc_kind", "doc_entry", "batch_id"], "left_semi")


def extract_jdbc(
    spark: SparkSession,
    url: str,
    source: str,
    feed: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one source table over JDBC in ``partitions`` parallel ranges, cast to the registry."""
    df = spark.read.jdbc(
        url, source, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )
    schema = FEED_SCHEMAS[feed]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_files(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read an exported source table (Parquet or CSV) with the registry schema."""
    reader = spark.read.schema(FEED_SCHEMAS[feed])
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def land(df: DataFrame, landing_root: str, feed: str, partition_by: str | None = "batch_id") -> str:
    """Write an extract to ``<landing_root>/<feed>``, partitioned by run when it has one."""
    path = f"{landing_root.rstrip('/')}/{feed}"
    if partition_by and partition_by in df.columns:
        # rows of a run go together; adaptive execution splits a run that is too large for one task
        writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    return path
