"""Continuously revised daily sales per item bucket.

Every feed that arrives in runs is read as a stream; a micro-batch moves the
revision point to the last run seen in any of them and rewrites the daily table
from the state of all feeds at that run, so late documents and later document
states (including cancellations, and partner or item changes) revise the days
they touch. Each micro-batch commits one new version of the table atomically,
and the stream's checkpoint lets a restart continue without skipping or
repeating a run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import cast_all, parse_columns
from ledgerflow.operators.upsert import SEQ
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.schemas import FEED_SCHEMAS
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore
from ledgerflow.sources.feeds import feed_pattern

DAILY = parse_columns(
    "doc_date date, item_bucket string, net_sales decimal(18,2), cost decimal(18,6), "
    "profit decimal(18,2)"
)
TABLE = "gold.daily_sales"
RUN_FEEDS = ("doc_headers", "doc_lines", "partners", "item_master")


def daily_sales(sales_lines: DataFrame) -> DataFrame:
    """Net sales, cost and profit per posting day and item bucket, over line rows."""
    df = sales_lines.filter(F.col("line_num").isNotNull()).groupBy("doc_date", "item_bucket").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("sales_at_cost").alias("cost"),
        F.sum("gross_profit").alias("profit"))
    return cast_all(df, DAILY)


def stream_daily_sales(spark: SparkSession, source_root: str, store_root: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily sales stream over the feeds landing at ``source_root`` until caught up."""
    store = TableStore(spark, store_root)
    control = Control(store)

    def runs(feed: str) -> DataFrame:
        reader = spark.readStream.schema(FEED_SCHEMAS[feed])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(feed_pattern(source_root, feed)).select(SEQ)

    def apply(batch: DataFrame, batch_id: int) -> None:
        start = dt.datetime.now()
        last = batch.agg(F.max(SEQ)).first()[0]
        if last is None:
            return
        stored = store.versions().get(TABLE)
        if stored:  # an older run that lands late is part of the newest state
            last = max(last, stored["max_batch_id"])
        state = Warehouse(spark, source_root, until_batch=last)
        n = store.replace(TABLE, daily_sales(state.sales_lines), max_batch_id=last)
        control.log_runs("stream_daily_sales", TABLE, start, dt.datetime.now(), row_count=n)

    query = (
        reduce(DataFrame.union, map(runs, RUN_FEEDS)).writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{store.root}/_streams/daily_sales")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = ", ".join(f"{c} {t}" for c, t in DAILY)
    return store.read(TABLE, spark.createDataFrame([], schema).schema)
