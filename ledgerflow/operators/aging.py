"""How old an amount is: open balances by invoice age, and stock on hand by the time it has lain there.

Nothing records which invoice a payment settles or which delivery a sale takes goods
from. What is left is therefore taken to come from the newest entries, as if the oldest
were settled or sold first. Entries are added up per day before they are put in order,
so a customer or item with very many of them is no larger than the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import rules as R
from ledgerflow.functions.expressions import cast_all, parse_columns
from ledgerflow.operators.current import BRONZE_TABLE_SQL
from ledgerflow.operators.silver import PURCHASE_LINES_SQL, SALES_LINES_SQL, TRANSFER_LINES_SQL

AS_OF = dt.date(2024, 12, 31)
RECEIVABLES = parse_columns(
    "card_code string, balance decimal(18,2), days_0_30 decimal(18,2), days_31_60 decimal(18,2), "
    "days_61_90 decimal(18,2), days_over_90 decimal(18,2), unmatched decimal(18,2)")
STOCK = parse_columns(
    "item_code string, warehouse string, on_hand decimal(18,6), days_0_30 decimal(18,6), days_31_90 decimal(18,6), "
    "days_91_180 decimal(18,6), days_over_180 decimal(18,6)")


def age_columns(part: Column, age: Column, limits: Sequence[int]) -> list[Column]:
    """Sums of ``part`` by age in days: up to each limit, and over the last; no age counts as oldest."""
    starts = [0, *(n + 1 for n in limits)]
    ranges = [F.sum(F.when(age.between(a, b), part).otherwise(0)).alias(f"days_{a}_{b}") for a, b in zip(starts, limits)]
    return [*ranges, F.sum(F.when(age.isNull() | (age > limits[-1]), part).otherwise(0)).alias(f"days_over_{limits[-1]}")]


def split_by_age(days: DataFrame, keys: Sequence[str], left: str, as_of: dt.date, limits: Sequence[int]) -> DataFrame:
    """What is ``left`` of each key's entries, by the age of the newest entries that account for it.

    ``days`` has one row per key and ``doc_date`` with the ``entered`` amount, 0 or
    more. Days after ``as_of`` have age 0; entries without a date are the oldest.
    """
    newer = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("doc_date")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col(left) - F.coalesce(F.sum("entered").over(newer), F.lit(0))
    age = F.when(F.col("doc_date").isNotNull(), F.greatest(F.datediff(F.lit(as_of), "doc_date"), F.lit(0)))
    parts = days.withColumns({"part": F.greatest(F.least("entered", rest), F.lit(0)), "age": age})
    return parts.groupBy(*keys, left).agg(*age_columns(F.col("part"), F.col("age"), limits))


def receivables_aging(customers: DataFrame, invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every customer's positive balance by the age of the live invoices it stems from.

    ``unmatched`` is what the customer's invoices don't account for.
    """
    owing = customers.filter("card_type = 'C' AND balance > 0").select("card_code", "balance")
    entered = invoices.filter(f"canceled = '{R.LIVE}' AND doc_date IS NOT NULL AND doc_total > 0").groupBy(
        "card_code", "doc_date").agg(F.sum("doc_total").alias("entered"))
    days = owing.join(entered, "card_code", "left").withColumn("entered", F.coalesce("entered", F.lit(0)))
    aged = split_by_age(days, ["card_code"], "balance", as_of, (30, 60, 90))
    matched = sum(F.col(c) for c in aged.columns if c.startswith("days_"))
    return cast_all(aged.withColumn("unmatched", F.col("balance") - matched), RECEIVABLES)


def stock_movements(sales: DataFrame, purchases: DataFrame, transfers: DataFrame) -> DataFrame:
    """Signed quantities per item, warehouse and day, from sales, purchase and transfer lines."""
    columns = ["item_code", "warehouse", "doc_date", "quantity"]
    sold = sales.withColumn("quantity", -F.col("quantity"))
    moved = transfers.filter("NOT from_warehouse <=> to_warehouse").select("item_code", "doc_date", F.inline(F.array(
        F.struct(F.col("from_warehouse").alias("warehouse"), (-F.col("quantity")).alias("quantity")),
        F.struct(F.col("to_warehouse").alias("warehouse"), F.col("quantity").alias("quantity")))))
    every = purchases.select(*columns).unionByName(sold.select(*columns)).unionByName(moved)
    return every.filter("warehouse IS NOT NULL AND quantity IS NOT NULL").filter(
        ~F.col("item_code").isin(R.BLANK, R.NULL_ITEM_TEXT))


def stock_aging(movements: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Positive stock per item and warehouse by the age of the movements that brought it in."""
    keys = ["item_code", "warehouse"]
    days = movements.groupBy(*keys, "doc_date").agg(
        F.sum("quantity").alias("net"), F.sum(F.greatest("quantity", F.lit(0))).alias("entered"))
    held = days.withColumn("on_hand", F.sum("net").over(Window.partitionBy(*keys))).filter("on_hand > 0")
    return cast_all(split_by_age(held, keys, "on_hand", as_of, (30, 90, 180)), STOCK)


# Cross-check SQL (DuckDB) that puts single invoices and movements in order instead of days.
RECEIVABLES_AGING_SQL = f"""
WITH c AS (SELECT card_code, balance FROM ({BRONZE_TABLE_SQL['customers']}) WHERE card_type = 'C' AND balance > 0),
i AS (SELECT card_code, doc_date, doc_total, coalesce(sum(doc_total) OVER (PARTITION BY card_code
        ORDER BY doc_date DESC, doc_entry ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
      FROM ({BRONZE_TABLE_SQL['invoices']}) WHERE canceled = 'N' AND doc_date IS NOT NULL AND doc_total > 0),
p AS (SELECT c.card_code, balance, DATE '{AS_OF}' - doc_date AS age, greatest(least(doc_total, balance - newer), 0) AS part
      FROM c LEFT JOIN i USING (card_code))
SELECT card_code, balance, coalesce(sum(part) FILTER (age <= 30), 0), coalesce(sum(part) FILTER (age BETWEEN 31 AND 60), 0),
  coalesce(sum(part) FILTER (age BETWEEN 61 AND 90), 0), coalesce(sum(part) FILTER (age > 90), 0),
  balance - coalesce(sum(part) FILTER (age IS NOT NULL), 0)
FROM p GROUP BY card_code, balance"""

STOCK_AGING_SQL = f"""
WITH t AS ({TRANSFER_LINES_SQL}),
m AS (SELECT item_code, warehouse, doc_date, quantity AS n FROM ({PURCHASE_LINES_SQL})
      UNION ALL SELECT item_code, warehouse, doc_date, -quantity FROM ({SALES_LINES_SQL})
      UNION ALL SELECT item_code, from_warehouse, doc_date, -quantity FROM t WHERE from_warehouse IS DISTINCT FROM to_warehouse
      UNION ALL SELECT item_code, to_warehouse, doc_date, quantity FROM t WHERE from_warehouse IS DISTINCT FROM to_warehouse),
k AS (SELECT *, row_number() OVER () AS r FROM m
      WHERE warehouse IS NOT NULL AND n IS NOT NULL AND item_code NOT IN ('<BLANK>', 'NULL')),
h AS (SELECT item_code, warehouse, sum(n) AS on_hand FROM k GROUP BY ALL HAVING sum(n) > 0),
o AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY item_code, warehouse ORDER BY doc_date DESC NULLS LAST, r
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer FROM k WHERE n > 0),
p AS (SELECT item_code, warehouse, on_hand, coalesce(DATE '{AS_OF}' - doc_date, 9999) AS age, greatest(least(n, on_hand - newer), 0) AS part
      FROM h JOIN o USING (item_code, warehouse))
SELECT item_code, warehouse, on_hand, coalesce(sum(part) FILTER (age <= 30), 0), coalesce(sum(part) FILTER (age BETWEEN 31 AND 90), 0),
  coalesce(sum(part) FILTER (age BETWEEN 91 AND 180), 0), coalesce(sum(part) FILTER (age > 180), 0)
FROM p GROUP BY item_code, warehouse, on_hand"""
