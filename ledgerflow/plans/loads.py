"""Loads: the nightly bronze load (with resume) and the silver/gold refresh.

The nightly load stages each feed and merges every extraction run not yet
applied into the 24 bronze tables, in registry order. All pending runs of a
table are merged together into the parts of the table that they touch
(``plans.merging``); the new table version, with the runs it took in, is
committed atomically. A few tables are built side by side, but committed in
order. The run log gets one row per run with the rows that it inserted or changed.

The applied runs are known one by one from the committed versions, so a run
that lands after newer ones is merged like any other, and a load that stops
anywhere resumes by simply running again. A run that a merge must refuse (null
or ambiguous key) stops the load at that table: the runs before it are
committed, the run is logged as failed with an error row, and the exception
propagates.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.current import CODE_LISTS, Current, bronze_rows, one_batch
from ledgerflow.operators.staging import REASON, accepted_rows, rejected_records, with_reject_reason
from ledgerflow.operators.upsert import REFUSED, SEQ, MergeRefused, upsert
from ledgerflow.plans import merging
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.schemas import ALL_HEADER_COLUMNS, ALL_LINE_COLUMNS, BRONZE, FEED_SCHEMAS, BronzeSpec
from ledgerflow.sinks.checkpoints import materialize
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore
from ledgerflow.sources.feeds import Feeds

# tables whose new versions are built side by side, so that small jobs of one fill cores that another leaves idle
TABLES_AT_ONCE = 4
DOC_FEEDS = ("doc_headers", "doc_lines", "partners", "item_master")

SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("data_mark", T.TimestampNTZType()),
])


def bronze_schema(spec: BronzeSpec) -> T.StructType:
    fields = {f.name: f for f in FEED_SCHEMAS[spec.feed].fields}
    return T.StructType([T.StructField(c, fields[c].dataType, True) for c in spec.columns])


def landed_runs(feed: DataFrame, landed: str) -> dict[str | None, set[int]]:
    """The runs of a feed for which the SQL condition ``landed`` holds, by document kind (None for master data)."""
    kind = F.col("doc_kind") if "doc_kind" in feed.columns else F.lit(None).cast("string")
    found = feed.filter(landed).groupBy(kind.alias("kind")).agg(F.collect_set(SEQ).alias("runs")).collect()
    return {r["kind"]: set(r["runs"]) for r in found}


def build_version(store: TableStore, spec: BronzeSpec, rows: DataFrame, pending: Collection[int] | None, current: dict | None,
                  now: dt.datetime, documents_per_part: int = merging.DOCUMENTS_PER_PART) -> tuple[dict | None, str | None]:
    """Merge ``rows`` of the ``pending`` runs into a new version of one bronze table, without making it current.

    ``current`` is the table's version so far. Lookups arrive whole, not in runs; their
    ``pending`` is None. Returns the version's manifest entry, if anything changed, and
    the message about a run that the merge must refuse.
    """
    if pending is None:
        return _replaced_lookup(store, spec, rows, current, now), None
    if pending:
        return _merged_runs(store, spec, rows.filter(F.col(SEQ).isin(*pending)), current, now, documents_per_part)
    empty = {"table_name": f"bronze.{spec.name}", "row_count": 0, "parts": {}, "data_mark": None if spec.is_header else now}
    return None if current else empty, None


def commit_version(store: TableStore, control: Control, spec: BronzeSpec, built: Future, now: dt.datetime) -> None:
    """Make a version current once it is ``built``.

    Any failure is logged as a failed run with 0 rows and an error row, then raised; the
    table and its mark only change by the commit, so a failure before it leaves both as
    they were.
    """
    start, name = dt.datetime.now(), f"bronze.{spec.name}"
    try:
        entry, refused = built.result()
        if entry:
            store.commit([entry], now)
        if refused:
            raise MergeRefused(refused)
    except Exception as exc:
        control.log_runs(f"merge_{spec.name}", spec.name, start, dt.datetime.now(), row_count=0, status="failed", error=str(exc))
        control.log_error(spec.feed, name, str(exc))
        raise


def _merged_runs(store: TableStore, spec: BronzeSpec, rows: DataFrame, current: dict | None, now: dt.datetime,
                 documents_per_part: int) -> tuple[dict | None, str | None]:
    """The version with all runs before the first that a merge must refuse, and the message about that one."""
    rule, name = merging.MergeRule(spec.keys, spec.policy, spec.version, documents_per_part), f"bronze.{spec.name}"
    entry, refused = merging.merge_runs(store, name, rows, rule, spec.columns, current)
    if refused is not None:
        entry, _ = merging.merge_runs(store, name, rows.filter(F.col(SEQ) < refused), rule, spec.columns, current)
    if entry and not spec.is_header:
        entry["data_mark"] = now
    return entry, f"{REFUSED}{refused}" if refused is not None else None


def _replaced_lookup(store: TableStore, spec: BronzeSpec, rows: DataFrame, current: dict | None, now: dt.datetime) -> dict:
    name = f"bronze.{spec.name}"
    merged = upsert(store.read_version(current, bronze_schema(spec)), one_batch(rows, spec.keys), spec.keys, spec.policy)
    counts, n_rows = Observation(), F.count(F.lit(1))
    path = store.write_version(name, merged.observe(
        counts, n_rows.alias("rows"), F.count_if(F.col("_action") == "insert").alias("inserted"),
        F.count_if(F.col("_action") == "update").alias("changed")).drop("_action"))
    n = counts.get
    return {"table_name": name, "path": path, "row_count": n["rows"], "data_mark": now, "run_counts": {0: (n["inserted"], n["changed"], 0)}}


def record_commits(control: Control, versions: dict[str, dict]) -> None:
    """Log every committed merge and save its mark, unless that is done already.

    The manifest row of a commit holds all that is needed, so what a load that died
    left open is done by the next one.
    """
    ended, marked = control.last_logged(), control.last_marked()
    runs, marks = [], []
    for spec in BRONZE.values():
        version, job = versions.get(f"bronze.{spec.name}"), f"merge_{spec.name}"
        if version and ended.get(job, dt.datetime.min) < version["committed_at"]:
            # lookups arrive whole, not in runs
            runs += [(job, spec.name, run if SEQ in spec.columns else None, version["load_time"], version["committed_at"], n[0] + n[1])
                     for run, n in (version["run_counts"] or {}).items()]
        if version and marked.get(spec.name, dt.datetime.min) < version["committed_at"]:
            marks.append((spec.name, version["data_mark"], None))
    if runs:
        control.log_successes(runs)
    if marks:
        control.save_checkpoints(marks)


def nightly_bronze_load(spark: SparkSession, source_root: str, store_root: str,
                        now: dt.datetime | None = None, until_batch: int | None = None,
                        stop_after: Callable[[str], bool] | None = None,
                        tables: Collection[str] = tuple(BRONZE), landed: str = "true",
                        documents_per_part: int = merging.DOCUMENTS_PER_PART) -> DataFrame:
    """Stage and merge every pending extraction run into all 24 bronze tables.

    ``until_batch`` limits the load to runs up to that id (a partial catch-up), and
    ``landed`` to runs for which this SQL condition on ``batch_id`` holds;
    ``stop_after(table)`` may return True to stop after a table, as an
    operator would; ``tables`` limits it to some tables. Returns one row per
    bronze table with its row count and data mark. Staging rejects are appended to the error log.
    """
    now = now or dt.datetime.now()
    feeds = Feeds(spark, source_root)
    store = TableStore(spark, store_root)
    control = Control(store)
    start = dt.datetime.now()
    specs = [spec for spec in BRONZE.values() if spec.name in tables]
    if until_batch is not None:
        landed = f"({landed}) AND batch_id <= {int(until_batch)}"
    versions, applied = store.versions(), store.applied_runs()
    record_commits(control, versions)
    pending: dict[str, set[int] | None] = {spec.name: None for spec in specs}
    staged = {}
    for feed in dict.fromkeys(spec.feed for spec in specs if spec.feed in DOC_FEEDS):
        runs = landed_runs(feeds[feed], landed)
        pending |= {spec.name: runs.get(spec.kind, set()) - applied.get(f"bronze.{spec.name}", set()) for spec in specs if spec.feed == feed}
        new = set().union(*(pending[spec.name] for spec in specs if spec.feed == feed))
        staged[feed] = stage_runs(control, feeds[feed].filter(F.col(SEQ).isin(*new) if new else F.lit(False)), feed)

    def build(spec: BronzeSpec) -> tuple[dict | None, str | None]:
        return build_version(store, spec, bronze_rows(feeds, spec, staged.get(spec.feed)), pending[spec.name],
                             versions.get(f"bronze.{spec.name}"), now, documents_per_part)

    # a load that may stop after any table builds none in advance
    at_once = TABLES_AT_ONCE if stop_after is None else 1
    pool, building = ThreadPoolExecutor(at_once), deque()
    try:
        for i, spec in enumerate(specs):
            while len(building) < at_once and i + len(building) < len(specs):
                building.append(pool.submit(inheritable_thread_target(build), specs[i + len(building)]))
            commit_version(store, control, spec, building.popleft(), now)
            if stop_after is not None and stop_after(spec.name):
                break
    finally:
        pool.shutdown(cancel_futures=True)
        record_commits(control, store.versions())
    return bronze_summary(spark, store)


def stage_runs(control: Control, rows: DataFrame, feed: str) -> DataFrame:
    """Stage new rows of a feed: one scan for those accepted, which are returned, those rejected and the count of both."""
    start, counts = dt.datetime.now(), Observation()
    read = materialize(with_reject_reason(rows, feed).observe(
        counts, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(REASON).isNotNull()).alias("rejected")))
    n = counts.get
    if n["rejected"]:
        control.log_rejects(rejected_records(read, feed), f"staging.{feed}")
    control.log_runs(f"stage_{feed}", f"staging.{feed}", start, dt.datetime.now(), row_count=n["rows"], rejected=n["rejected"])
    return accepted_rows(read, feed)


def bronze_summary(spark: SparkSession, store: TableStore) -> DataFrame:
    """Row count and data mark of every bronze table, from the manifest and checkpoints."""
    versions = store.versions()
    marks = {r["source_table"]: r["last_load_date"]
             for r in Control(store).checkpoints().collect()}
    rows = []
    for spec in BRONZE.values():
        v = versions.get(f"bronze.{spec.name}")
        rows.append((spec.name, v["row_count"] if v else 0,
                     marks.get(spec.name) if spec.is_header else None))
    return spark.createDataFrame(rows, SUMMARY)


def current_from_store(store: TableStore) -> Current:
    """The current bronze state read from the stored tables."""

    def docs(kind_tables: dict[str, str], columns) -> DataFrame:
        out = None
        for kind, table in kind_tables.items():
            df = store.read(f"bronze.{table}", bronze_schema(BRONZE[table]))
            df = df.select(*[
                (F.lit(kind) if c == "doc_kind" else
                 F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in columns
            ])
            out = df if out is None else out.unionByName(df)
        fields = {**{f.name: f.dataType for f in FEED_SCHEMAS["doc_headers"].fields},
                  **{f.name: f.dataType for f in FEED_SCHEMAS["doc_lines"].fields}}
        return out.select(*[F.col(c).cast(fields[c]).alias(c) for c in columns])

    header_tables = {s.kind: s.name for s in BRONZE.values() if s.kind and s.is_header}
    line_tables = {s.kind: s.name for s in BRONZE.values() if s.kind and not s.is_header}
    cur = Current(None)
    cur.__dict__.update(
        headers=docs(header_tables, ALL_HEADER_COLUMNS),
        lines=docs(line_tables, ALL_LINE_COLUMNS),
        customers=store.read("bronze.customers", bronze_schema(BRONZE["customers"])),
        items=store.read("bronze.items", bronze_schema(BRONZE["items"])),
        item_groups=store.read("bronze.item_groups", bronze_schema(BRONZE["item_groups"])),
        series=store.read("bronze.series", bronze_schema(BRONZE["series"])),
        lists={n: store.read(f"bronze.{n}", bronze_schema(BRONZE[n])) for n in CODE_LISTS},
    )
    return cur


# Tables written by a refresh, in dependency order, with their partition column.
REFRESH_TABLES = (
    ("silver.silver_sales", None), ("silver.silver_purchases", None),
    ("silver.silver_transfers", None), ("silver.sales_lines", "month"),
    ("silver.purchase_lines", "month"), ("silver.transfer_lines", "month"),
    ("gold.dim_warehouse", None), ("gold.dim_profit_center", None),
    ("gold.dim_customer", None), ("gold.dim_item", None), ("gold.dim_date", None),
    ("gold.fact_sales", "month_start"), ("gold.fact_purchases", "month_start"),
    ("gold.fact_transfers", "month_start"), ("gold.inventory_flow", None),
    ("gold.monthly_inventory_flow", None), ("gold.flow_by_segment", None),
    ("gold.rolling_balances", None), ("gold.opening_balances", None),
    ("gold.inventory_statement", None),
)


def refresh_warehouse(spark: SparkSession, source_root: str, store_root: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Rebuild every silver and gold table from current bronze, as one refresh.

    Each table is written to a new version and stamped with one load time.
    Later tables read the versions just written, not their plans, which cuts
    the lineage between layers. The new versions become current together in
    one manifest commit; if any write fails, every table keeps its previous
    content and the failure is logged.
    """
    now = now or dt.datetime.now()
    store = TableStore(spark, store_root)
    control = Control(store)
    w = Warehouse(spark, source_root, reuse=False)
    cur = current_from_store(store)
    w._current = {k: cur for k in (None, ("invoice", "credit_note"),
                                     ("ap_invoice", "ap_credit", "receipt"), ("transfer",),
                                     ("invoice", "credit_note", "ap_invoice", "ap_credit",
                                      "receipt", "transfer"), ())}
    written: list[dict] = []
    start = dt.datetime.now()

    def build(name: str) -> DataFrame:
        short = name.split(".", 1)[1]
        return {
            "silver_sales": w.silver_sales, "silver_purchases": w.silver_purchases,
            "silver_transfers": w.silver_transfers,
        }[short]() if short.startswith("silver_") else getattr(w, {
            "monthly_inventory_flow": "monthly_flow"}.get(short, short))

    try:
        for name, part in REFRESH_TABLES:
            df = build(name).withColumn("load_date", F.lit(now).cast("timestamp_ntz"))
            cols = [part] if part else []
            if part == "month":
                df = df.withColumn("month", F.trunc("doc_date", "month"))
            path = store.write_version(name, df, cols)
            stored = spark.read.parquet(path)
            n = stored.count()
            written.append({"table_name": name, "path": path, "row_count": n})
            # later layers read what was written, not the plan that produced it
            _swap(w, name, stored.drop("load_date", *([part] if part == "month" else [])))
        store.commit(written, now)
    except Exception as exc:
        control.log_runs("refresh_warehouse", None, start, dt.datetime.now(), row_count=0,
                         status="failed", error=str(exc))
        control.log_error("bronze", "silver/gold", str(exc))
        raise
    end = dt.datetime.now()
    for e in written:
        control.log_runs("refresh_warehouse", e["table_name"], start, end,
                         row_count=e["row_count"])
    rows = [(e["table_name"].split(".", 1)[1], e["row_count"]) for e in written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _swap(w: Warehouse, name: str, df: DataFrame) -> None:
    short = name.split(".", 1)[1]
    attr = {"monthly_inventory_flow": "monthly_flow"}.get(short, short)
    if attr in ("sales_lines", "purchase_lines", "transfer_lines") or not attr.startswith(
            "silver_"):
        w.__dict__[attr] = df
