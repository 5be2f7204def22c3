"""Fact tables stored by month, of which a refresh rewrites only the months that changed.

A late document, a correction or a renamed partner can alter lines of any month, so
the facts are derived anew and compared with the stored ones by key. Each month is a
table version of its own: months without differences keep their files, and all
changed months of a fact become current in one commit.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.upsert import SEQ
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore

FACT_KEYS = {
    "fact_sales": ("doc_kind", "doc_entry", "line_num"),
    "fact_purchases": ("doc_kind", "doc_entry", "line_num"),
    "fact_transfers": ("doc_entry", "line_num"),
}
RUN_FEEDS = ("doc_headers", "doc_lines", "partners", "item_master")
CHANGES = "table_name string, month_start date, added bigint, removed bigint, changed bigint"


def month_label(month: dt.date | None) -> str:
    return f"{month:%Y_%m}" if month else "undated"


def stored_fact(store: TableStore, fact: str, like: DataFrame) -> DataFrame:
    """All current months of a stored fact, with the columns of ``like``; empty before the first refresh."""
    months = re.compile(rf"gold\.{fact}_(\d+_\d\d|undated)")
    paths = [v["path"] for name, v in store.versions().items() if months.fullmatch(name)]
    return store.spark.read.schema(like.schema).parquet(*paths) if paths else like.filter("false")


def changed_months(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows added, removed and changed per ``month_start``; months without differences give none.

    Rows are compared by two hashes, so only these are shuffled. Hashes skip nulls, so
    they also take in which values are null.
    """
    values = [c for c in new.columns if c not in (*keys, "month_start")]
    hashed = [*values, *[F.isnull(c) for c in values]]
    row = F.struct(F.xxhash64(*hashed).alias("a"), F.hash(*hashed).alias("b"))
    sides = old.select(*keys, "month_start", row.alias("row"), F.lit(False).alias("is_new")).unionByName(
        new.select(*keys, "month_start", row.alias("row"), F.lit(True).alias("is_new")))
    pairs = sides.groupBy(*keys, "month_start").agg(
        F.max(F.when(~F.col("is_new"), F.col("row"))).alias("old"), F.max(F.when(F.col("is_new"), F.col("row"))).alias("new"))
    return pairs.filter("NOT old <=> new").groupBy("month_start").agg(
        F.count_if(F.isnull("old")).alias("added"), F.count_if(F.isnull("new")).alias("removed"),
        F.count_if(F.isnotnull("old") & F.isnotnull("new")).alias("changed"))


def refresh_changed_months(spark: SparkSession, source_root: str, store_root: str, until_batch: int | None = None) -> DataFrame:
    """Bring the three stored facts up to the last run; one row per fact and month that changed.

    A fact whose saved checkpoint already covers the last run is left alone. Its
    checkpoint advances after its months are committed, so a refresh that stops
    anywhere is completed by the next one.
    """
    store, out = TableStore(spark, store_root), []
    control = Control(store)
    w = Warehouse(spark, source_root, until_batch=until_batch, reuse=True)
    last = reduce(DataFrame.union, [w.feeds[f].agg(F.max(SEQ).alias(SEQ)) for f in RUN_FEEDS]).agg(F.max(SEQ)).first()[0]
    applied = {r["source_table"]: r["last_key"] for r in control.checkpoints().collect()}
    for fact, keys in FACT_KEYS.items():
        start, name = dt.datetime.now(), f"gold.{fact}"
        if last is None or (applied.get(name) or 0) >= last:
            continue
        try:
            new = getattr(w, fact)  # a projection of lines that are stored already
            changes = changed_months(stored_fact(store, fact, new), new, keys).collect()
            entries = _write_months(store, fact, new, [r["month_start"] for r in changes])
        except Exception as exc:
            control.log_runs("refresh_changed_months", name, start, dt.datetime.now(), row_count=0, status="failed", error=str(exc))
            raise
        if entries:
            store.commit(entries)
        control.save_checkpoint(name, None, last_key=last)
        control.log_runs("refresh_changed_months", name, start, dt.datetime.now(), row_count=sum(e["row_count"] for e in entries))
        out += [(fact, *r) for r in changes]
    return spark.createDataFrame(out, CHANGES)


def _write_months(store: TableStore, fact: str, rows: DataFrame, months: list[dt.date | None]) -> list[dict]:
    """Write the rows of ``months``, a folder for each, and return their manifest entries."""
    if not months:
        return []
    label = F.coalesce(F.date_format("month_start", "yyyy_MM"), F.lit("undated"))
    labelled = rows.withColumn("month", label).filter(F.col("month").isin(*map(month_label, months)))
    path = store.write_version(f"gold.{fact}", labelled.hint("rebalance", "month"), ["month"])
    counts = {r["month"]: r["count"] for r in labelled.groupBy("month").count().collect()}
    emptied = store.write_version(f"gold.{fact}", rows.filter("false")) if len(counts) < len(months) else None
    return [{"table_name": f"gold.{fact}_{m}", "path": f"{path}/month={m}" if m in counts else emptied, "row_count": counts.get(m, 0)}
            for m in map(month_label, months)]
