"""Streaming upserts of documents and their lines.

The feeds are read with Structured Streaming as files land; ``foreachBatch`` stages each
micro-batch and merges it into the parts of the stored table that it touches, and the
new version is committed atomically. The merge doesn't depend on the order in which runs
arrive or on how they are grouped into micro-batches, and replaying a micro-batch after
a restart (when the table committed but the stream's checkpoint did not) changes
nothing. ``trigger(availableNow=True)`` processes everything that has landed and stops,
which suits a nightly schedule; the same query runs continuously with a processing-time
trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.operators.current import header_policy
from ledgerflow.operators.staging import stage
from ledgerflow.operators.upsert import REFUSED, MergeRefused
from ledgerflow.plans.merging import MergeRule, merge_runs
from ledgerflow.schemas import ALL_HEADER_COLUMNS, ALL_LINE_COLUMNS, FEED_SCHEMAS, OVERWRITE
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore

HEADER_KEYS = ("doc_kind", "doc_entry")
LINE_KEYS = ("doc_kind", "doc_entry", "line_num")


def _schema(feed: str, columns) -> T.StructType:
    fields = {f.name: f for f in FEED_SCHEMAS[feed].fields}
    return T.StructType([fields[c] for c in columns])


def _stream_upsert(spark: SparkSession, source: str, feed: str, store_root: str, table: str,
                   rule: MergeRule, columns, files_per_trigger: int) -> DataFrame:
    store = TableStore(spark, store_root)
    control = Control(store)
    stream = spark.readStream.schema(FEED_SCHEMAS[feed]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        start = dt.datetime.now()
        try:
            entry, refused = merge_runs(store, table, stage(batch, feed), rule, columns, store.versions().get(table))
            if refused is not None:
                # nothing is committed yet, so the stream stays at this micro-batch
                raise MergeRefused(f"{REFUSED}{refused}")
        except Exception as exc:
            control.log_runs(f"stream_{table}", table, start, dt.datetime.now(), row_count=0, status="failed", error=str(exc))
            control.log_error(feed, table, str(exc))
            raise
        if entry:
            store.commit([entry])
        changed = sum(n[0] + n[1] for n in entry["run_counts"].values()) if entry else 0
        control.log_runs(f"stream_{table}", table, start, dt.datetime.now(), row_count=changed)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{store.root}/_streams/{table}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(table, _schema(feed, columns))


def stream_document_upserts(spark: SparkSession, source: str, store_root: str,
                            files_per_trigger: int = 64) -> DataFrame:
    """Keep current headers of every kind from the header runs landing at ``source``."""
    return _stream_upsert(spark, source, "doc_headers", store_root, "bronze.documents",
                          MergeRule(HEADER_KEYS, header_policy(), "update_date"), ALL_HEADER_COLUMNS, files_per_trigger)


def stream_line_upserts(spark: SparkSession, source: str, store_root: str,
                        files_per_trigger: int = 64) -> DataFrame:
    """Keep current lines of every kind from the line runs landing at ``source``."""
    return _stream_upsert(spark, source, "doc_lines", store_root, "bronze.document_lines",
                          MergeRule(LINE_KEYS, OVERWRITE, None), ALL_LINE_COLUMNS, files_per_trigger)
