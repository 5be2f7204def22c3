"""Control tables: run log, error log, checkpoints and lineage.

All four are append-only. The checkpoint table keeps every mark ever saved;
its current state is the newest row per source table. Rows are built as
small DataFrames (one per run and table) and appended in one write each.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import BRONZE
from ledgerflow.sinks.store import TableStore

RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("rejected", T.LongType()),
])
ERROR_LOG = T.StructType([
    T.StructField("error_id", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("error_time", T.TimestampNTZType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("failed_record", T.StringType()),
])
CHECKPOINTS = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("last_load_date", T.TimestampNTZType()),
    T.StructField("last_key", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
LINEAGE = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

RUN_LOG_TABLE = "control.run_log"
ERROR_LOG_TABLE = "control.error_log"
CHECKPOINT_TABLE = "control.checkpoints"
LINEAGE_TABLE = "control.lineage"


class Control:
    """Writers and readers of the control tables of one :class:`TableStore`."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark: SparkSession = store.spark

    # run log ---------------------------------------------------------------
    def log_runs(self, name: str, table: str | None, start: dt.datetime, end: dt.datetime,
                 counts: DataFrame | None = None, row_count: int | None = None,
                 status: str = "success", error: str | None = None, rejected: int | None = None) -> None:
        """Append run-log rows: one per run in ``counts`` (``batch_id``, ``row_count``), or one row.

        ``rejected`` is the number of rows that a staging run read but didn't accept.
        """
        rid = uuid.uuid4().hex
        if counts is not None:
            df = counts.select(
                F.lit(rid).alias("run_id"), F.lit(name).alias("name"),
                F.lit(table).alias("table_name"), F.col("batch_id").cast("long"),
                F.lit(start).cast("timestamp_ntz").alias("start_time"),
                F.lit(end).cast("timestamp_ntz").alias("end_time"),
                F.lit(status).alias("status"), F.col("row_count").cast("long"),
                F.lit(error).cast("string").alias("error_message"), F.lit(rejected).cast("long").alias("rejected"),
            )
        else:
            df = self.spark.createDataFrame(
                [(rid, name, table, None, start, end, status, row_count, error, rejected)], RUN_LOG)
        self.store.append(RUN_LOG_TABLE, df.coalesce(1))

    def run_log(self) -> DataFrame:
        return self.store.read_appended(RUN_LOG_TABLE, RUN_LOG)

    def log_successes(self, runs: list[tuple]) -> None:
        """Append rows ``(name, table_name, batch_id, start_time, end_time, row_count)`` of runs that ended well, in one write."""
        rid = uuid.uuid4().hex
        rows = [(rid, *run[:5], "success", run[5], None, None) for run in runs]
        self.store.append(RUN_LOG_TABLE, self.spark.createDataFrame(rows, RUN_LOG).coalesce(1))

    def last_logged(self) -> dict[str, dt.datetime]:
        """When each job last ended well."""
        ended = self.run_log().filter("status = 'success'").groupBy("name").agg(F.max("end_time").alias("time"))
        return {r["name"]: r["time"] for r in ended.collect()}

    # error log -------------------------------------------------------------
    def log_error(self, source: str, target: str, message: str,
                  failed_record: str | None = None) -> None:
        row = (uuid.uuid4().hex, source, target, dt.datetime.now(), message, failed_record)
        self.store.append(ERROR_LOG_TABLE, self.spark.createDataFrame([row], ERROR_LOG))

    def log_rejects(self, quarantined: DataFrame, target: str) -> None:
        """Append quarantined staging rows to the error log, with source and target names.

        Rows already logged for ``target`` (same raw record, which carries its run
        id) are not logged again, so replaying a load leaves the log as it was.
        Repeated rows within one delivery are all kept.
        """
        df = quarantined.select(
            F.expr("uuid()").alias("error_id"),
            F.col("source_table"),
            F.lit(target).alias("target_table"),
            F.localtimestamp().alias("error_time"),
            F.concat(F.lit("value too long: "), F.col("reason")).alias("error_message"),
            F.col("failed_record"),
        )
        logged = (self.error_log().filter(F.col("target_table") == target)
                  .select("source_table", "failed_record").distinct())
        fresh = df.join(logged, (df["source_table"].eqNullSafe(logged["source_table"]))
                        & (df["failed_record"].eqNullSafe(logged["failed_record"])), "left_anti")
        self.store.append(ERROR_LOG_TABLE, fresh)

    def error_log(self) -> DataFrame:
        return self.store.read_appended(ERROR_LOG_TABLE, ERROR_LOG)

    # checkpoints -----------------------------------------------------------
    def save_checkpoint(self, table: str, last_load_date: dt.datetime | None,
                        last_key: int | None = None) -> None:
        """Save a mark; call only after the table's write has committed."""
        self.save_checkpoints([(table, last_load_date, last_key)])

    def save_checkpoints(self, marks: list[tuple[str, dt.datetime | None, int | None]]) -> None:
        """Save the marks of several tables in one write."""
        now = dt.datetime.now()
        rows = self.spark.createDataFrame([(*mark, now) for mark in marks], CHECKPOINTS)
        self.store.append(CHECKPOINT_TABLE, rows.coalesce(1))

    def last_marked(self) -> dict[str, dt.datetime]:
        """When each table's mark was last saved."""
        saved = self.store.read_appended(CHECKPOINT_TABLE, CHECKPOINTS).groupBy("source_table").agg(F.max("updated_at").alias("time"))
        return {r["source_table"]: r["time"] for r in saved.collect()}

    def checkpoints(self) -> DataFrame:
        """Current mark per source table: its newest saved row."""
        hist = self.store.read_appended(CHECKPOINT_TABLE, CHECKPOINTS)
        w = Window.partitionBy("source_table").orderBy(F.desc("updated_at"))
        return hist.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
            "source_table", "last_load_date", "last_key")

    # lineage ---------------------------------------------------------------
    def record_lineage(self, edges: list[tuple[str, str, str]]) -> DataFrame:
        """Append lineage edges ``(target, source, rule)``, each table named with its layer."""
        now = dt.datetime.now()
        df = self.spark.createDataFrame([(*edge, now) for edge in edges], LINEAGE)
        self.store.append(LINEAGE_TABLE, df.coalesce(1))
        return df


SILVER_SOURCES = {
    "silver_sales": ("invoices", "invoice_lines", "credit_notes", "credit_note_lines",
                     "customers", "items", "item_groups", "series", "agents", "sales_classes",
                     "item_classes", "item_categories", "item_subcategories",
                     "item_subcategories2", "item_suppliers"),
    "silver_purchases": ("ap_invoices", "ap_invoice_lines", "ap_credits", "ap_credit_lines",
                         "receipts", "receipt_lines", "items", "item_groups", "series"),
    "silver_transfers": ("transfers", "transfer_lines", "items", "item_groups"),
}
GOLD_SOURCES = {
    "dim_warehouse": ("warehouses", "locations"),
    "dim_profit_center": ("profit_centers", "warehouses"),
    "dim_customer": ("bronze.customers", "bronze.agents", "bronze.sales_classes"),
    "dim_item": ("bronze.items", "bronze.item_groups"),
    "dim_date": ("silver.sales_lines", "silver.purchase_lines", "silver.transfer_lines"),
    "fact_sales": ("silver.sales_lines",),
    "fact_purchases": ("silver.purchase_lines",),
    "fact_transfers": ("silver.transfer_lines",),
    "inventory_flow": ("gold.fact_sales", "gold.fact_purchases", "gold.fact_transfers"),
    "monthly_inventory_flow": ("gold.inventory_flow",),
    "flow_by_segment": ("gold.monthly_inventory_flow",),
    "rolling_balances": ("gold.flow_by_segment", "opening_stock", "gold.dim_date"),
    "inventory_statement": ("gold.rolling_balances", "gold.dim_warehouse",
                            "gold.dim_profit_center"),
}


def lineage_edges() -> list[tuple[str, str, str]]:
    """Target, source and rule for every table that a bronze, silver or gold table reads."""
    bronze = [(f"bronze.{s.name}", s.feed, f"{s.policy} upsert on {', '.join(s.keys)}") for s in BRONZE.values()]
    silver = [(f"silver.{t}", f"bronze.{s}", "full refresh") for t, sources in SILVER_SOURCES.items() for s in sources]
    gold = [(f"gold.{t}", s, "full refresh") for t, sources in GOLD_SOURCES.items() for s in sources]
    return bronze + silver + gold
