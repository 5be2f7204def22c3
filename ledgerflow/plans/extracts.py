"""Incremental extracts that start from the marks of the last load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.upsert import SEQ
from ledgerflow.schemas import APPEND_ONLY, BRONZE
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore
from ledgerflow.sources.extract import changed_since
from ledgerflow.sources.feeds import Feeds

RUN = ["doc_kind", "doc_entry", "batch_id"]
APPENDED = "source_table string, key_before bigint, rows_taken bigint, key_after bigint"


def extract_from_checkpoints(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Extract headers changed since each kind's mark, with the lines delivered with them.

    A kind's mark is the one that its last extract saved or, before the first, that
    of its bronze table; a kind without a mark is taken whole, and so are headers
    without a version. Rows are stored raw as ``landing.changed_headers`` and
    ``landing.changed_lines``; then the greatest version taken becomes the new mark.
    Returns one row per document kind of the feed.
    """
    feeds, store = Feeds(spark, source_root), TableStore(spark, store_root)
    control, start = Control(store), dt.datetime.now()
    saved = {r["source_table"]: r["last_load_date"] for r in control.checkpoints().collect()}
    marks = spark.createDataFrame(
        [(s.kind, saved.get(f"extract.{s.kind}") or saved.get(s.name)) for s in BRONZE.values() if s.kind and s.is_header]
        + [("goods_return", saved.get("extract.goods_return"))], "doc_kind string, mark_before timestamp_ntz")
    try:
        changed = feeds.doc_headers.join(marks, "doc_kind", "left").filter(
            "update_date IS NULL OR mark_before IS NULL OR update_date >= mark_before").select(*feeds.doc_headers.columns)
        headers_path = store.write_version("landing.changed_headers", changed)
        headers = spark.read.schema(changed.schema).parquet(headers_path)
        with_lines = feeds.doc_lines.join(headers.select(*RUN), RUN, "left_semi").select(*feeds.doc_lines.columns)
        lines_path = store.write_version("landing.changed_lines", with_lines)
        lines = spark.read.schema(with_lines.schema).parquet(lines_path)
        taken = headers.groupBy("doc_kind").agg(F.count("*").alias("header_rows"), F.max("update_date").alias("mark_after"))
        summary = feeds.doc_headers.select("doc_kind").distinct().join(marks, "doc_kind", "left").join(
            taken, "doc_kind", "left").join(lines.groupBy("doc_kind").agg(F.count("*").alias("line_rows")), "doc_kind", "left")
        rows = summary.fillna(0, ["header_rows", "line_rows"]).select(
            "doc_kind", "mark_before", "header_rows", "line_rows", "mark_after").collect()
    except Exception as exc:
        control.log_runs("extract_from_checkpoints", None, start, dt.datetime.now(), row_count=0, status="failed", error=str(exc))
        raise
    n_headers, n_lines = (sum(r[c] for r in rows) for c in ("header_rows", "line_rows"))
    store.commit([{"table_name": "landing.changed_headers", "path": headers_path, "row_count": n_headers},
                  {"table_name": "landing.changed_lines", "path": lines_path, "row_count": n_lines}])
    for r in rows:
        if r["mark_after"] is not None:
            control.save_checkpoint(f"extract.{r['doc_kind']}", r["mark_after"])
    control.log_runs("extract_from_checkpoints", None, start, dt.datetime.now(), row_count=n_headers + n_lines)
    return spark.createDataFrame(rows, summary.select("doc_kind", "mark_before", "header_rows", "line_rows", "mark_after").schema)


def extract_changed_documents(spark: SparkSession, source_root: str, store_root: str, mark: dt.datetime | None = None) -> DataFrame:
    """Extract headers changed at or after the saved mark, and the lines delivered with them, as stored raw.

    ``mark`` counts where none is saved yet; without either, every row is taken. Both
    tables become current together; then the greatest version taken becomes the mark.
    Returns the headers.
    """
    feeds, store, start = Feeds(spark, source_root), TableStore(spark, store_root), dt.datetime.now()
    control, job = Control(store), "extract.documents"
    saved = control.checkpoints().filter(F.col("source_table") == job).first()
    picked = changed_since(feeds.doc_headers, feeds.doc_lines, "update_date", saved["last_load_date"] if saved else mark)
    entries, last = [], Observation()
    try:
        for name, rows in zip(("landing.document_headers", "landing.document_lines"), picked):
            counts = Observation()
            watched = rows.observe(counts, F.count(F.lit(1)).alias("rows"))
            if not entries:
                watched = watched.observe(last, F.max("update_date").alias("mark"))
            entries.append({"table_name": name, "path": store.write_version(name, watched), "row_count": counts.get["rows"]})
    except Exception as exc:
        control.log_runs("extract_changed_documents", None, start, dt.datetime.now(), row_count=0, status="failed", error=str(exc))
        raise
    store.commit(entries)
    if last.get["mark"] is not None:
        control.save_checkpoint(job, last.get["mark"])
    control.log_runs("extract_changed_documents", None, start, dt.datetime.now(), row_count=sum(e["row_count"] for e in entries))
    return spark.read.schema(picked[0].schema).parquet(entries[0]["path"])


def extract_appended_rows(spark: SparkSession, source_root: str, store_root: str, until_batch: int | None = None) -> DataFrame:
    """Extract what was appended to each feed since its saved key mark, the greatest run taken so far.

    For feeds without a change date, such as document lines. The filter on the run
    reaches the scan. New rows are stored raw as a version of ``landing.<feed>``; only
    then is their greatest run saved as the new mark. One row per feed.
    """
    feeds, store = Feeds(spark, source_root, until_batch), TableStore(spark, store_root)
    control, out = Control(store), []
    marks = {r["source_table"]: r["last_key"] for r in control.checkpoints().collect()}
    for feed in APPEND_ONLY:
        start, counts, before = dt.datetime.now(), Observation(), marks.get(f"appended.{feed}")
        rows = feeds[feed] if before is None else feeds[feed].filter(F.col(SEQ) > before)
        try:
            path = store.write_version(f"landing.{feed}", rows.observe(counts, F.count(F.lit(1)).alias("rows"), F.max(SEQ).alias("last")))
        except Exception as exc:
            control.log_runs("extract_appended_rows", feed, start, dt.datetime.now(), row_count=0, status="failed", error=str(exc))
            raise
        taken, last = counts.get["rows"], counts.get["last"]
        if taken:
            store.commit([{"table_name": f"landing.{feed}", "path": path, "row_count": taken}])
            control.save_checkpoint(f"appended.{feed}", None, last)
        control.log_runs("extract_appended_rows", feed, start, dt.datetime.now(), row_count=taken)
        out.append((feed, before, taken, last if taken else before))
    return spark.createDataFrame(out, APPENDED)
