"""Reports over the sales fact and the dimensions.

Every report aggregates before it joins, so wide facts are reduced to one
row per group before meeting a dimension. Ratios are computed from sums,
never by averaging per-line percentages. Windows without a partition key
run only over already-aggregated rows whose count is bounded by the
calendar or by a lookup list (months, years, agents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import rules as R
from ledgerflow.functions.expressions import cast_all, parse_columns, percent, ratio

OUTSTANDING = parse_columns(
    "card_code string, card_name string, balance decimal(18,2), agent string, "
    "sales_class string"
)
CREDIT = parse_columns(
    "card_code string, balance decimal(18,2), credit_limit decimal(18,2), "
    "utilization decimal(18,6), over_limit boolean"
)
BY_CLASS = parse_columns(
    "sales_class_code string, sales_class string, buying_customers bigint, "
    "net_sales decimal(18,2), profit decimal(18,2)"
)
SALES_RETURNS = parse_columns(
    "item_bucket string, invoiced decimal(18,2), returned decimal(18,2), "
    "net_sales decimal(18,2), return_rate decimal(18,6)"
)
PROFITABILITY = parse_columns(
    "item_bucket string, group_name string, net_sales decimal(18,2), cost decimal(18,6), "
    "profit decimal(18,2), margin_pct decimal(18,6)"
)
TREND_MONTHLY = parse_columns(
    "month_start date, net_sales decimal(18,2), change decimal(18,2), change_pct decimal(18,6)"
)
TREND_YEARLY = parse_columns(
    "year int, net_sales decimal(18,2), change decimal(18,2), change_pct decimal(18,6)"
)
AGENTS = parse_columns(
    "agent_code string, agent string, net_sales decimal(18,2), profit decimal(18,2), "
    "share_pct decimal(18,6), sales_rank int"
)
DISTRIBUTION = parse_columns(
    "series int, warehouse string, net_sales decimal(18,2), share_pct decimal(18,6)"
)
MOVEMENT = parse_columns(
    "item_code string, purchased_qty decimal(18,6), purchase_net decimal(18,2), "
    "sold_qty decimal(18,6), net_sales decimal(18,2), cost_of_sales decimal(18,6), "
    "transferred_qty decimal(18,6)"
)
ACTIVITY = parse_columns(
    "card_code string, invoices bigint, credit_notes bigint, net_sales decimal(18,2), "
    "profit decimal(18,2), first_date date, last_date date, balance decimal(18,2)"
)



def _zero2():
    return F.lit(0).cast("decimal(18,2)")


def _zero6():
    return F.lit(0).cast("decimal(18,6)")


def outstanding_balances(customers: DataFrame) -> DataFrame:
    """Customers (card type ``C``) whose master balance is positive."""
    df = customers.filter((F.col("card_type") == "C") & (F.col("balance") > 0))
    return cast_all(df, OUTSTANDING)


def credit_utilization(customers: DataFrame) -> DataFrame:
    """Balance as a share of the credit limit per customer; null without a usable limit."""
    util = ratio("balance", "credit_limit")
    df = customers.filter(F.col("card_type") == "C").withColumn("utilization", util)
    df = df.withColumn("over_limit", F.col("utilization") > 1)
    return cast_all(df, CREDIT)


def sales_by_class(fact: DataFrame) -> DataFrame:
    """Buying customers, net sales and profit per sales classification."""
    df = fact.groupBy("sales_class_code", "sales_class").agg(
        F.count_distinct("card_code").alias("buying_customers"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("profit").alias("profit"),
    )
    return cast_all(df, BY_CLASS)


def sales_and_returns(fact: DataFrame) -> DataFrame:
    """Invoiced, returned (credited), net sales and return rate per item bucket."""
    df = fact.groupBy("item_bucket").agg(
        F.sum(F.when(F.col("doc_kind") == "invoice", F.col("net_sales")).otherwise(_zero2()))
        .alias("invoiced"),
        (-F.sum(F.when(F.col("doc_kind") == "credit_note", F.col("net_sales"))
                .otherwise(_zero2()))).alias("returned"),
    )
    df = df.withColumn("net_sales", F.col("invoiced") - F.col("returned"))
    df = df.withColumn("return_rate", ratio("returned", "invoiced"))
    return cast_all(df, SALES_RETURNS)


def profitability(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Sales, cost, profit and margin per item bucket and item group.

    The fact is first summed per bucket and item, so the join to the item
    dimension sees one row per item rather than one per line.
    """
    per_item = fact.groupBy("item_bucket", "item_code").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"),
    )
    groups = items.select(F.col("item_code").alias("_item"), "group_name")
    df = per_item.join(groups, F.col("item_code") == F.col("_item"), "left")
    df = df.withColumn("group_name", F.coalesce("group_name", F.lit(R.BLANK)))
    df = df.groupBy("item_bucket", "group_name").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"),
    )
    df = df.withColumn("margin_pct", percent("profit", "net_sales"))
    return cast_all(df, PROFITABILITY)


def _with_change(df: DataFrame, order: str) -> DataFrame:
    w = Window.orderBy(order)
    prev = F.lag("net_sales").over(w)
    return df.withColumn("_prev", prev).withColumns({
        "change": F.col("net_sales") - F.col("_prev"),
        "change_pct": percent(F.col("net_sales") - F.col("_prev"), "_prev"),
    })


def sales_trend_monthly(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net sales per calendar month (0 when none) and the change from the month before."""
    per_month = fact.groupBy("month_start").agg(F.sum("net_sales").alias("net_sales"))
    df = calendar.select("month_start").join(per_month, "month_start", "left")
    df = df.withColumn("net_sales", F.coalesce("net_sales", _zero2()))
    return cast_all(_with_change(df, "month_start"), TREND_MONTHLY)


def sales_trend_yearly(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net sales per calendar year (0 when none) and the change from the year before."""
    per_year = fact.groupBy(F.year("month_start").alias("year")).agg(
        F.sum("net_sales").alias("net_sales"))
    years = calendar.select("year").distinct()
    df = years.join(per_year, "year", "left")
    df = df.withColumn("net_sales", F.coalesce("net_sales", _zero2()))
    return cast_all(_with_change(df, "year"), TREND_YEARLY)


def agent_performance(fact: DataFrame) -> DataFrame:
    """Net sales, profit, share of all net sales and rank per agent."""
    df = fact.groupBy("agent_code", "agent").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("profit").alias("profit"))
    total = F.sum("net_sales").over(Window.partitionBy())
    df = df.withColumn("_total", total)
    df = df.withColumn("share_pct", percent("net_sales", "_total"))
    df = df.withColumn("sales_rank", F.rank().over(Window.orderBy(F.desc("net_sales"))))
    return cast_all(df, AGENTS)


def sales_distribution(fact: DataFrame) -> DataFrame:
    """Net sales per series (branch) and warehouse with the warehouse's share of its branch."""
    df = fact.groupBy("series", "warehouse").agg(F.sum("net_sales").alias("net_sales"))
    df = df.withColumn("_branch", F.sum("net_sales").over(Window.partitionBy("series")))
    df = df.withColumn("share_pct", percent("net_sales", "_branch"))
    return cast_all(df, DISTRIBUTION)


def item_movement(fact_sales: DataFrame, fact_purchases: DataFrame,
                  fact_transfers: DataFrame) -> DataFrame:
    """Bought, sold and transferred quantities and values per item, side by side.

    The three facts are stacked into one narrow table and summed in one
    aggregation, instead of joining three aggregates.
    """
    cols = ("purchased_qty", "purchase_net", "sold_qty", "net_sales", "cost_of_sales",
            "transferred_qty")

    def part(df, **values):
        return df.select("item_code", *[
            (values[c] if c in values else F.lit(None)).cast("decimal(38,6)").alias(c)
            for c in cols
        ])

    stacked = (
        part(fact_purchases, purchased_qty=F.col("quantity"), purchase_net=F.col("net_amount"))
        .unionByName(part(fact_sales, sold_qty=F.col("quantity"),
                          net_sales=F.col("net_sales"), cost_of_sales=F.col("cost")))
        .unionByName(part(fact_transfers, transferred_qty=F.col("quantity")))
    )
    df = stacked.groupBy("item_code").agg(
        *[F.coalesce(F.sum(c), _zero6()).alias(c) for c in cols])
    return cast_all(df, MOVEMENT)


def customer_activity(sales_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoices, credit notes, net sales, profit, first and last invoice date per customer.

    Reads the line rows of the uncollapsed sales (the sales fact's rows),
    which still carry the posting date.
    """
    lines = sales_lines.filter(F.col("line_num").isNotNull())
    inv = F.col("doc_kind") == "invoice"
    df = lines.groupBy("card_code").agg(
        F.count_distinct(F.when(inv, F.col("doc_entry"))).alias("invoices"),
        F.count_distinct(F.when(F.col("doc_kind") == "credit_note", F.col("doc_entry")))
        .alias("credit_notes"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("gross_profit").alias("profit"),
        F.min(F.when(inv, F.col("doc_date"))).alias("first_date"),
        F.max(F.when(inv, F.col("doc_date"))).alias("last_date"),
    )
    bal = customers.select(F.col("card_code").alias("_c"), "balance")
    df = df.join(bal, F.col("card_code") == F.col("_c"), "left")
    return cast_all(df, ACTIVITY)
