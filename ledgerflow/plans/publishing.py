"""Publishing results: the reports for dashboards, the findings of the data-quality audits, and single tables.

Each set is built from one state of the extract and stored whole. All its tables
become current in one commit, so readers keep the previous set until the new one is
complete, and running a job again replaces its results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import reports
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore


def publish(store: TableStore, job: str, layer: str, tables: Mapping[str, Callable[[], DataFrame]],
            counted: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows) -> dict[str, tuple[DataFrame, int]]:
    """Build and store ``tables`` in ``layer``; returns each one as stored, with its count.

    The count is that of ``counted(name, stored)`` and goes to the run log, one row
    for each table. A table that can't be built is logged and raised, and none changes.
    """
    control, stored, written = Control(store), {}, []
    for name, build in tables.items():
        start = dt.datetime.now()
        try:
            built = build()
            path = store.write_version(f"{layer}.{name}", built)
            rows = store.spark.read.schema(built.schema).parquet(path)
            stored[name] = rows, counted(name, rows).count()
        except Exception as exc:
            control.log_runs(job, f"{layer}.{name}", start, dt.datetime.now(), row_count=0, status="failed", error=str(exc))
            control.log_error("bronze", f"{layer}.{name}", str(exc))
            raise
        written.append((start, {"table_name": f"{layer}.{name}", "path": path, "row_count": stored[name][1]}))
    store.commit([entry for _, entry in written])
    for start, entry in written:
        control.log_runs(job, entry["table_name"], start, dt.datetime.now(), row_count=entry["row_count"])
    return stored


def publish_reports(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Store the nine dashboard reports; one row per report with its rows and net sales."""
    w = Warehouse(spark, source_root, reuse=True)
    stored = publish(TableStore(spark, store_root), "publish_reports", "reports", {
        "outstanding_balances": lambda: reports.outstanding_balances(w.dim_customer),
        "credit_utilization": lambda: reports.credit_utilization(w.dim_customer),
        "sales_by_class": lambda: reports.sales_by_class(w.fact_sales),
        "sales_and_returns_by_group": lambda: reports.sales_and_returns(w.fact_sales),
        "profitability_by_group": lambda: reports.profitability(w.fact_sales, w.dim_item),
        "sales_trend_monthly": lambda: reports.sales_trend_monthly(w.fact_sales, w.dim_date),
        "sales_trend_yearly": lambda: reports.sales_trend_yearly(w.fact_sales, w.dim_date),
        "agent_performance": lambda: reports.agent_performance(w.fact_sales),
        "sales_distribution": lambda: reports.sales_distribution(w.fact_sales),
    })
    totals = [(name, n, rows.agg(F.coalesce(F.sum("net_sales"), F.lit(0))).first()[0] if "net_sales" in rows.columns else None)
              for name, (rows, n) in stored.items()]
    return spark.createDataFrame(totals, "report_name string, row_count bigint, net_sales decimal(38,2)").withColumn(
        "net_sales", F.col("net_sales").cast("decimal(18,2)"))


def store_findings(spark: SparkSession, audits: Mapping[str, Callable[[], DataFrame]], store_root: str) -> DataFrame:
    """Store the result of every audit; one row per audit with its number of findings.

    Of an audit that lists all it compared, with a ``difference``, only rows where
    this isn't 0 are findings.
    """
    def findings(name: str, rows: DataFrame) -> DataFrame:
        return rows.filter("difference <> 0") if "difference" in rows.columns else rows

    stored = publish(TableStore(spark, store_root), "run_quality_audits", "quality", audits, findings)
    return spark.createDataFrame([(name, n) for name, (_, n) in stored.items()], "audit string, findings bigint")


def store_profit_centers(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Replace the bronze profit-centre table with the cleaned sheet; returns it as stored."""
    stored = publish(TableStore(spark, store_root), "ingest_profit_center_sheet", "bronze", {
        "profit_centers": lambda: Warehouse(spark, source_root).profit_center_sheet})
    return stored["profit_centers"][0]


def store_purchases_with_goods_returns(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Rebuild the silver purchases with their goods returns; returns them as stored.

    The stored rows also carry ``load_date``, one time for all.
    """
    now = F.lit(dt.datetime.now()).cast("timestamp_ntz")
    stored = publish(TableStore(spark, store_root), "purchases_with_goods_returns", "silver", {
        "purchases_with_goods_returns": lambda: Warehouse(spark, source_root).silver_purchases(
            goods_returns=True).withColumn("load_date", now)})
    return stored["purchases_with_goods_returns"][0].drop("load_date")
