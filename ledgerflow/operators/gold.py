"""Gold dimensions and line-grain facts.

Dimensions are small, one row per business key. Facts keep line grain and
read the uncollapsed silver lines, so quantities and costs survive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import rules as R
from ledgerflow.functions.expressions import bucket, cast_all, month_start, parse_columns
from ledgerflow.operators.current import Current
from ledgerflow.operators.silver import ATTRIBUTES, customers_wide, items_wide

DIM_WAREHOUSE = parse_columns(
    "warehouse string, warehouse_name string, location_code int, location_name string"
)
DIM_PROFIT_CENTER = parse_columns("warehouse string, center_code string, center_name string")
DIM_CUSTOMER = parse_columns(
    "card_code string, card_name string, card_type string, balance decimal(18,2), "
    "credit_limit decimal(18,2), agent_code string, agent string, sales_class_code string, "
    "sales_class string"
)
DIM_ITEM = parse_columns(
    "item_code string, item_name string, group_code string, group_name string, "
    "item_bucket string, item_class string, item_category string, item_subcategory string, "
    "item_subcategory2 string, item_supplier string"
)
DIM_DATE = parse_columns(
    "month_start date, month_sort int, year int, quarter int, month_year string"
)
FACT_SALES = parse_columns(
    "doc_kind string, doc_entry bigint, line_num int, month_start date, card_code string, "
    "item_code string, item_bucket string, agent_code string, agent string, "
    "sales_class_code string, sales_class string, warehouse string, series int, "
    "quantity decimal(18,6), net_sales decimal(18,2), cost decimal(18,6), "
    "profit decimal(18,2)"
)
FACT_PURCHASES = parse_columns(
    "doc_kind string, doc_entry bigint, line_num int, month_start date, item_code string, "
    "item_bucket string, warehouse string, series int, quantity decimal(18,6), "
    "gross_amount decimal(18,2), discount_amount decimal(18,2), net_amount decimal(18,2)"
)
FACT_TRANSFERS = parse_columns(
    "doc_entry bigint, line_num int, month_start date, item_code string, item_bucket string, "
    "from_warehouse string, to_warehouse string, quantity decimal(18,6), value decimal(18,6)"
)

# what the facts and the calendar read of each line table
SALES_FACT_INPUT = (
    "doc_kind", "doc_entry", "line_num", "doc_date", "card_code", "item_code", "item_bucket",
    "agent_code", "agent", "sales_class_code", "sales_class", "warehouse", "series", "quantity",
    "net_sales", "sales_at_cost", "gross_profit",
)
PURCHASE_FACT_INPUT = (
    "doc_kind", "doc_entry", "line_num", "doc_date", "item_code", "item_bucket", "warehouse",
    "series", "quantity", "gross_amount", "net_amount",
)
TRANSFER_FACT_INPUT = (
    "doc_entry", "line_num", "doc_date", "item_code", "item_bucket", "from_warehouse",
    "to_warehouse", "quantity", "item_cost",
)


def clean_text(c):
    """Trim surrounding white space; an empty result is null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def dim_warehouse(warehouses: DataFrame, locations: DataFrame) -> DataFrame:
    """Every warehouse with its trimmed name and location name (``<BLANK>`` when missing)."""
    loc = locations.select(
        F.col("location_code").alias("_loc"), clean_text("location_name").alias("_loc_name")
    )
    df = warehouses.join(loc, F.col("location_code") == F.col("_loc"), "left")
    df = df.select(
        "warehouse",
        F.coalesce(clean_text("warehouse_name"), F.lit(R.BLANK)).alias("warehouse_name"),
        "location_code",
        F.coalesce(F.col("_loc_name"), F.lit(R.BLANK)).alias("location_name"),
    )
    return cast_all(df, DIM_WAREHOUSE)


def dim_profit_center(sheet: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One profit centre per known, mapped warehouse.

    ``sheet`` is the cleaned spreadsheet export. The smallest centre code
    wins, then the smallest centre name (nulls last).
    """
    known = warehouses.select(F.col("warehouse").alias("_w"))
    rows = sheet.filter(F.col("center_code").isNotNull() & F.col("warehouse").isNotNull())
    rows = rows.join(known, F.col("warehouse") == F.col("_w"), "left_semi")
    best = rows.groupBy("warehouse").agg(
        F.min(F.struct(
            F.col("center_code").alias("code"),
            F.col("center_name").isNull().alias("no_name"),
            F.col("center_name").alias("name"),
        )).alias("_best")
    )
    df = best.select("warehouse", F.col("_best.code").alias("center_code"),
                     F.col("_best.name").alias("center_name"))
    return cast_all(df, DIM_PROFIT_CENTER)


def dim_customer(cur: Current) -> DataFrame:
    """Each current business partner with agent and sales class resolved or defaulted."""
    df = customers_wide(cur).select(
        F.col("c_card_code").alias("card_code"),
        F.col("c_card_name").alias("card_name"),
        F.col("c_card_type").alias("card_type"),
        F.col("c_balance").alias("balance"),
        F.col("c_credit_limit").alias("credit_limit"),
        F.coalesce("a_code", F.lit(R.BLANK)).alias("agent_code"),
        F.coalesce("a_name", F.lit(R.BRANCH)).alias("agent"),
        F.coalesce("s_code", F.lit(R.BLANK)).alias("sales_class_code"),
        F.coalesce("s_name", F.lit(R.BRANCH)).alias("sales_class"),
    )
    return cast_all(df, DIM_CUSTOMER)


def dim_item(cur: Current) -> DataFrame:
    """Each current item with group, IA/OMNI/Others bucket and five attribute names."""
    df = items_wide(cur).select(
        F.col("i_item_code").alias("item_code"),
        "item_name",
        F.coalesce(F.col("g_code").cast("string"), F.lit(R.NO_GROUP_CODE)).alias("group_code"),
        F.coalesce("g_name", F.lit(R.BLANK)).alias("group_name"),
        bucket("g_name").alias("item_bucket"),
        *[F.coalesce(out, F.lit(R.BLANK)).alias(out) for out, _, _ in ATTRIBUTES],
    )
    return cast_all(df, DIM_ITEM)


def dim_date(*line_tables: DataFrame) -> DataFrame:
    """One row per month from the earliest to the latest posting month, no gaps.

    Each table gives its own bounds (one row), so the optimizer can drop the joins
    that only add columns; the months are generated from them, and the result
    grows with the calendar, not with the data.
    """
    each = [t.agg(F.min("doc_date").alias("lo"), F.max("doc_date").alias("hi")) for t in line_tables]
    bounds = reduce(DataFrame.unionByName, each).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    months = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(month_start("lo"), month_start("hi"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    df = months.select(
        "month_start",
        (F.year("month_start") * 100 + F.month("month_start")).alias("month_sort"),
        F.year("month_start").alias("year"),
        F.quarter("month_start").alias("quarter"),
        F.date_format("month_start", "MMM yyyy").alias("month_year"),
    )
    return cast_all(df, DIM_DATE)


def fact_sales(sales_lines: DataFrame) -> DataFrame:
    """Sales at line grain, signed; documents without lines give no row."""
    df = sales_lines.filter(F.col("line_num").isNotNull()).select(
        "doc_kind", "doc_entry", "line_num", month_start("doc_date").alias("month_start"),
        "card_code", "item_code", "item_bucket", "agent_code", "agent", "sales_class_code",
        "sales_class", "warehouse", "series", "quantity", "net_sales",
        F.col("sales_at_cost").alias("cost"), F.col("gross_profit").alias("profit"),
    )
    return cast_all(df, FACT_SALES)


def fact_purchases(purchase_lines: DataFrame) -> DataFrame:
    """Purchases at line grain, signed, with the discount as gross minus net."""
    df = purchase_lines.select(
        "doc_kind", "doc_entry", "line_num", month_start("doc_date").alias("month_start"),
        "item_code", "item_bucket", "warehouse", "series", "quantity", "gross_amount",
        (F.col("gross_amount") - F.col("net_amount")).alias("discount_amount"),
        "net_amount",
    )
    return cast_all(df, FACT_PURCHASES)


def fact_transfers(transfer_lines: DataFrame) -> DataFrame:
    """Transfers at line grain, valued at quantity times unit cost (to 6 decimals)."""
    df = transfer_lines.select(
        "doc_entry", "line_num", month_start("doc_date").alias("month_start"), "item_code",
        "item_bucket", "from_warehouse", "to_warehouse", "quantity",
        F.round(F.col("quantity") * F.col("item_cost"), 6).alias("value"),
    )
    return cast_all(df, FACT_TRANSFERS)


# Cross-check SQL (DuckDB) of the two spreadsheet-and-lookup dimensions.
DIM_WAREHOUSE_SQL = (
    "SELECT w.warehouse, coalesce(nullif(trim(w.warehouse_name), ''), '<BLANK>') AS "
    "warehouse_name, w.location_code, coalesce(nullif(trim(l.location_name), ''), '<BLANK>') "
    "AS location_name FROM warehouses w LEFT JOIN locations l "
    "ON w.location_code = l.location_code"
)


def _dim_profit_center_sql() -> str:
    from ledgerflow.sources.sheets import PROFIT_CENTER_SHEET_SQL

    return (
        f"WITH s AS ({PROFIT_CENTER_SHEET_SQL}) SELECT warehouse, center_code, center_name FROM "
        "(SELECT *, row_number() OVER (PARTITION BY warehouse ORDER BY center_code, "
        "center_name NULLS LAST) AS rn FROM s WHERE center_code IS NOT NULL "
        "AND warehouse IN (SELECT warehouse FROM warehouses)) t WHERE rn = 1"
    )


DIM_PROFIT_CENTER_SQL = _dim_profit_center_sql()
