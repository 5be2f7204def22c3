"""Forecast of the quantity sold per item and warehouse, for purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import rules as R
from ledgerflow.functions.expressions import cast_all, month_start, parse_columns
from ledgerflow.sinks.checkpoints import materialize

FORECAST = parse_columns("item_code string, warehouse string, month_start date, quantity decimal(18,6)")


def monthly_quantities(sales_lines: DataFrame) -> DataFrame:
    """Quantity sold less returns per item, warehouse and month; lines without one of these don't count."""
    known = sales_lines.filter("warehouse IS NOT NULL AND doc_date IS NOT NULL AND quantity IS NOT NULL").filter(
        ~F.col("item_code").isin(R.BLANK, R.NULL_ITEM_TEXT))
    return known.groupBy("item_bucket", "item_code", "warehouse", month_start("doc_date").alias("month_start")).agg(
        F.sum("quantity").cast("double").alias("sold"))


def seasons(monthly: DataFrame) -> DataFrame:
    """How far each calendar month lies above or below its year's average, per item bucket.

    Single items sell too rarely to show a season, so their bucket's counts. Items count
    from the year after their first sale, or new ones would make a year's end look like a
    season. Only years with sales in all twelve months tell; without one there are no rows.
    """
    first = F.min("month_start").over(Window.partitionBy("item_code", "warehouse"))
    known = monthly.withColumn("first", first).filter(F.col("first") < F.trunc("month_start", "year"))
    year = Window.partitionBy("item_bucket", F.year("month_start"))
    totals = known.groupBy("item_bucket", "month_start").agg(F.sum("sold").alias("sold"))
    whole = totals.withColumns({"months": F.count("*").over(year), "mean": F.avg("sold").over(year)}).filter(
        "months = 12 AND mean > 0 AND sold > 0")
    return whole.groupBy("item_bucket", F.month("month_start").alias("month")).agg(F.avg(F.col("sold") / F.col("mean")).alias("season"))


def forecast_demand(sales_lines: DataFrame, months: int = 3, memory: float = 0.8) -> DataFrame:
    """Expected quantity of the ``months`` after the last one with sales, never below 0.

    The level of an item in a warehouse is the average of all months since the item's
    first sale in any warehouse, idle ones included, freed of the season; each month
    weighs ``memory`` times the next. The season of the month to come is then put back
    in. Counting from a warehouse's own first sale would take every rare sale for the
    usual month.
    """
    monthly = materialize(monthly_quantities(sales_lines))
    season = materialize(seasons(monthly))
    last = monthly.select(F.max("month_start")).scalar()
    age = F.months_between("last", "month_start")

    def in_season(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("month", F.month("month_start"))
        return keyed.join(season, ["item_bucket", "month"], "left").withColumn("season", F.coalesce("season", F.lit(1.0)))

    weight = F.pow(F.lit(memory), age)
    launched = F.min("month_start").over(Window.partitionBy("item_code"))
    dated = monthly.withColumns({"last": last, "launched": launched})
    levels = in_season(dated).groupBy("item_bucket", "item_code", "warehouse", "last").agg(
        F.sum(F.col("sold") / F.col("season") * weight).alias("weighted"), F.first(F.months_between("last", "launched")).alias("oldest"))
    level = F.col("weighted") * (1 - memory) / (1 - F.pow(F.lit(memory), F.col("oldest") + 1))
    coming = F.explode(F.sequence(F.add_months("last", 1), F.add_months("last", months), F.expr("INTERVAL 1 MONTH")))
    ahead = in_season(levels.select("item_bucket", "item_code", "warehouse", level.alias("level"), coming.alias("month_start")))
    return cast_all(ahead.withColumn("quantity", F.greatest(F.col("level") * F.col("season"), F.lit(0.0))), FORECAST)
