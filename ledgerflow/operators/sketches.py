"""Approximate aggregates for dashboards over very large fact tables.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna
sketch, both merged map-side, so a hot group never gathers its rows in one
task. Heavy hitters are counted exactly with a partially aggregated
group-by, which is as cheap and has no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import cast_all, parse_columns

BUYERS = parse_columns("month_start date, buying_customers double")
QUANTILES = parse_columns(
    "item_bucket string, n bigint, p50 decimal(18,2), p90 decimal(18,2), p99 decimal(18,2)"
)
FREQUENT = parse_columns("item_code string, share double")


def approx_buyers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (relative standard deviation ``rsd``)."""
    df = fact.groupBy("month_start").agg(
        F.approx_count_distinct("card_code", rsd).alias("buying_customers"))
    return cast_all(df, BUYERS)


def approx_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of signed line net sales per item bucket.

    The rank error is at most ``1 / accuracy`` of the bucket's count.
    """
    df = fact.filter(F.col("net_sales").isNotNull()).groupBy("item_bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("net_sales", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    df = df.select("item_bucket", "n", F.col("_q")[0].alias("p50"),
                   F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    return cast_all(df, QUANTILES)


def frequent_items(fact: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Items on at least ``min_share`` of all sales lines, with their share.

    The total is a scalar subquery over the per-item counts (the same
    exchange, reused), so no window collects all groups into one partition.
    """
    counts = fact.groupBy("item_code").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    df = counts.withColumn("share", F.col("_n") / total).filter(F.col("share") >= min_share)
    return cast_all(df, FREQUENT)
