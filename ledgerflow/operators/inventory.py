"""Stock-value ledger, monthly flows and rolling balances.

The ledger signs every movement: purchases add their net amount, sales
remove their cost (credit notes put it back), and a transfer removes value
at its source and adds it at its destination. Balances are running sums of
monthly net flow over a gap-free month grid per warehouse and segment, so
each month's beginning is the previous month's ending. Nothing is clamped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import cast_all, parse_columns, segment

FLOW = parse_columns(
    "doc_kind string, doc_entry bigint, line_num int, flow string, warehouse string, "
    "month_start date, item_bucket string, segment string, amount decimal(18,6)"
)
MEASURES = ("purchases", "sales_at_cost", "transfers_in", "transfers_out", "net")
MONTHLY = parse_columns(
    "warehouse string, month_start date, item_bucket string, purchases decimal(18,6), "
    "sales_at_cost decimal(18,6), transfers_in decimal(18,6), transfers_out decimal(18,6), "
    "net decimal(18,6)"
)
BY_SEGMENT = parse_columns(
    "warehouse string, month_start date, segment string, purchases decimal(18,6), "
    "sales_at_cost decimal(18,6), transfers_in decimal(18,6), transfers_out decimal(18,6), "
    "net decimal(18,6)"
)
ROLLING = parse_columns(
    "warehouse string, segment string, month_start date, beginning decimal(18,6), "
    "net decimal(18,6), ending decimal(18,6)"
)
OPENING = parse_columns(
    "warehouse string, segment string, month_start date, beginning decimal(18,6)"
)
STATEMENT = parse_columns(
    "warehouse string, warehouse_name string, location_name string, center_code string, "
    "center_name string, segment string, month_start date, beginning decimal(18,6), "
    "purchases decimal(18,6), transfers_in decimal(18,6), transfers_out decimal(18,6), "
    "sales_at_cost decimal(18,6), net decimal(18,6), ending decimal(18,6)"
)
RECONCILIATION = parse_columns(
    "warehouse string, segment string, seed decimal(18,6), ledger_net decimal(18,6), "
    "final_ending decimal(18,6), difference decimal(18,6)"
)


def _zero():
    return F.lit(0).cast("decimal(18,6)")


def inventory_flow(fact_sales: DataFrame, fact_purchases: DataFrame,
                   fact_transfers: DataFrame) -> DataFrame:
    """One signed ledger row per purchase line, sale line and transfer leg.

    Transfer legs come from one pass over each transfer line (``inline`` of a
    two-element array), not from scanning transfers twice.
    """
    purchases = fact_purchases.select(
        "doc_kind", "doc_entry", "line_num", F.lit("purchase").alias("flow"), "warehouse",
        "month_start", "item_bucket", F.col("net_amount").cast("decimal(18,6)").alias("amount"),
    )
    sales = fact_sales.select(
        "doc_kind", "doc_entry", "line_num", F.lit("sale").alias("flow"), "warehouse",
        "month_start", "item_bucket", (-F.col("cost")).cast("decimal(18,6)").alias("amount"),
    )
    legs = fact_transfers.select(
        F.lit("transfer").alias("doc_kind"), "doc_entry", "line_num", "month_start",
        "item_bucket",
        F.inline(F.array(
            F.struct(F.lit("transfer_out").alias("flow"),
                     F.col("from_warehouse").alias("warehouse"),
                     (-F.col("value")).cast("decimal(18,6)").alias("amount")),
            F.struct(F.lit("transfer_in").alias("flow"),
                     F.col("to_warehouse").alias("warehouse"),
                     F.col("value").cast("decimal(18,6)").alias("amount")),
        )),
    )
    df = purchases.unionByName(sales).unionByName(legs, allowMissingColumns=False)
    df = df.filter(F.col("warehouse").isNotNull() & F.col("amount").isNotNull())
    return cast_all(df.withColumn("segment", segment("item_bucket")), FLOW)


def _flow_sums(flow: DataFrame, keys: list[str]) -> DataFrame:
    def total(kind, sign=1):
        s = F.sum(F.when(F.col("flow") == kind, F.col("amount")).otherwise(_zero()))
        return s if sign > 0 else -s

    df = flow.groupBy(*keys).agg(
        total("purchase").alias("purchases"),
        total("sale", -1).alias("sales_at_cost"),
        total("transfer_in").alias("transfers_in"),
        total("transfer_out", -1).alias("transfers_out"),
    )
    return df.withColumn(
        "net",
        F.col("purchases") + F.col("transfers_in") - F.col("transfers_out")
        - F.col("sales_at_cost"),
    )


def monthly_flow(flow: DataFrame) -> DataFrame:
    """Purchases, sales at cost, transfers in and out and net per warehouse, month and bucket."""
    return cast_all(_flow_sums(flow, ["warehouse", "month_start", "item_bucket"]), MONTHLY)


def flow_by_segment(monthly: DataFrame) -> DataFrame:
    """Monthly flows regrouped into the segments ``IA`` and ``OMNI/Others``."""
    df = monthly.withColumn("segment", segment("item_bucket")).groupBy(
        "warehouse", "month_start", "segment"
    ).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return cast_all(df, BY_SEGMENT)


def seeds(opening_stock: DataFrame) -> DataFrame:
    """Opening stock value per warehouse and segment (a null amount counts as 0)."""
    return opening_stock.groupBy("warehouse", "segment").agg(
        F.coalesce(F.sum("amount"), _zero()).alias("seed")
    )


def rolling_balances(by_segment: DataFrame, opening_stock: DataFrame,
                     calendar: DataFrame) -> DataFrame:
    """Beginning, net and ending value per warehouse, segment and month of the calendar.

    The grid is every pair seen in the flows or the seeds, times every month
    of ``calendar``. Months come from the calendar's two bounds (scalar
    subqueries), expanded per pair, so no pairwise join is needed. Balances are a
    running sum per pair, whose window holds one row per calendar month.
    """
    s = seeds(opening_stock)
    pairs = by_segment.select("warehouse", "segment").unionByName(
        s.select("warehouse", "segment")
    ).distinct()
    lo = calendar.select(F.min("month_start")).scalar()
    hi = calendar.select(F.max("month_start")).scalar()
    grid = pairs.select(
        "warehouse", "segment",
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    df = (
        grid.join(by_segment.select("warehouse", "segment", "month_start", "net"),
                  ["warehouse", "segment", "month_start"], "left")
        .join(s, ["warehouse", "segment"], "left")
        .withColumn("net", F.coalesce("net", _zero()))
        .withColumn("seed", F.coalesce("seed", _zero()))
    )
    w = Window.partitionBy("warehouse", "segment").orderBy("month_start")
    before = F.coalesce(
        F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, -1)), _zero()
    )
    df = df.withColumn("beginning", F.col("seed") + before)
    df = df.withColumn("ending", F.col("beginning") + F.col("net"))
    return cast_all(df, ROLLING)


def opening_balances(rolling: DataFrame) -> DataFrame:
    """Beginning value per warehouse, segment and month."""
    return cast_all(rolling, OPENING)


def inventory_statement(rolling: DataFrame, by_segment: DataFrame, warehouses: DataFrame,
                        profit_centers: DataFrame) -> DataFrame:
    """Monthly flows beside beginning and ending balances, labelled for reporting.

    ``warehouses`` is the warehouse dimension and ``profit_centers`` the
    profit-centre dimension.
    """
    keys = ["warehouse", "segment", "month_start"]
    flows = by_segment.select(*keys, *[m for m in MEASURES if m != "net"])
    df = (
        rolling.join(flows, keys, "left")
        .join(warehouses.select("warehouse", "warehouse_name", "location_name"),
              "warehouse", "left")
        .join(profit_centers.select("warehouse", "center_code", "center_name"),
              "warehouse", "left")
    )
    df = df.withColumns({m: F.coalesce(m, _zero()) for m in MEASURES if m != "net"})
    df = df.withColumns({
        "warehouse_name": F.coalesce("warehouse_name", F.lit("<BLANK>")),
        "location_name": F.coalesce("location_name", F.lit("<BLANK>")),
    })
    return cast_all(df, STATEMENT)


def reconciliation(rolling: DataFrame, flow: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Per warehouse and segment: seed plus all ledger flow against the last ending balance."""
    last = rolling.groupBy("warehouse", "segment").agg(
        F.max_by("ending", "month_start").alias("final_ending")
    )
    ledger = flow.groupBy("warehouse", "segment").agg(F.sum("amount").alias("ledger_net"))
    df = (
        last.join(seeds(opening_stock), ["warehouse", "segment"], "left")
        .join(ledger, ["warehouse", "segment"], "left")
        .withColumn("seed", F.coalesce("seed", _zero()))
        .withColumn("ledger_net", F.coalesce("ledger_net", _zero()))
    )
    df = df.withColumn(
        "difference", F.col("final_ending") - F.col("seed") - F.col("ledger_net")
    )
    return cast_all(df, RECONCILIATION)
