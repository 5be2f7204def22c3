"""Why figures differ: amounts that reports leave out, and what suppliers' price changes cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import rules as R
from ledgerflow.functions.expressions import cast_all, parse_columns
from ledgerflow.operators.current import BRONZE_TABLE_SQL, Current
from ledgerflow.operators.silver import PURCHASE_KINDS, PURCHASE_LINES_SQL, SALES_KINDS
from ledgerflow.rules import DEFAULT_RULES, Rules

REASONS = parse_columns("doc_kind string, reason string, n_lines bigint, amount decimal(18,2)")
VARIANCE = parse_columns(
    "card_code string, item_code string, year int, quantity decimal(18,6), net_amount decimal(18,2), "
    "avg_price decimal(18,6), previous_price decimal(18,6), variance decimal(18,2)")


def exclusion_reason(rules: Rules) -> Column:
    """The first rule that keeps a line out of sales or purchases, else ``reported``."""
    sale, item = F.col("doc_kind").isin(*SALES_KINDS), F.col("item_code")
    open_only = F.col("doc_kind").isin(*(k for k, (_, only) in PURCHASE_KINDS.items() if only))
    number = F.expr("try_cast(doc_num AS BIGINT)")
    rule = {
        "no header": F.col("h_entry").isNull(),
        "not live": ~F.col("canceled").eqNullSafe(R.LIVE),
        "not open": open_only & ~F.col("doc_status").eqNullSafe(R.OPEN),
        "unknown customer": sale & F.col("known_card").isNull(),
        "excluded number": sale & (F.col("doc_num").isNull() | number.isin(*rules.excluded_doc_nums)),
        "excluded series": ~sale & (F.col("series_name").isNull() | F.col("series_name").isin(*rules.excluded_series)),
        "no item": ~sale & (item.isNull() | (item == R.NULL_ITEM_TEXT)),
    }
    return F.coalesce(*[F.when(holds, reason) for reason, holds in rule.items()], F.lit("reported"))


def reconcile_reported_amounts(cur: Current, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines and line totals of sales and purchase documents by the rule that leaves them out of the reports."""
    kinds = (*SALES_KINDS, *PURCHASE_KINDS)
    heads = cur.headers.filter(F.col("doc_kind").isin(*kinds)).join(
        cur.customers.select(F.col("card_code").alias("known_card")), F.expr("card_code = known_card"), "left").join(
        cur.series.select("series", "series_name"), "series", "left")
    heads = heads.select("doc_kind", F.col("doc_entry").alias("h_entry"), "canceled", "doc_status", "known_card", "doc_num", "series_name")
    lines = cur.lines.filter(F.col("doc_kind").isin(*kinds)).select("doc_kind", "doc_entry", "item_code", "line_total")
    joined = lines.alias("l").join(heads.alias("h"), F.expr("l.doc_kind = h.doc_kind AND doc_entry = h_entry"), "left").drop(F.col("h.doc_kind"))
    return cast_all(joined.groupBy("doc_kind", exclusion_reason(rules).alias("reason")).agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum("line_total"), F.lit(0)).alias("amount")), REASONS)


def price_variance(purchase_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each supplier's yearly spend per item against what the same quantity cost at the previous year's average price."""
    suppliers = headers.filter("doc_kind = 'ap_invoice' AND card_code IS NOT NULL").select("doc_entry", "card_code")
    bought = purchase_lines.filter("doc_kind = 'ap_invoice' AND doc_date IS NOT NULL AND net_amount IS NOT NULL AND quantity > 0")
    yearly = bought.join(suppliers, "doc_entry").groupBy("card_code", "item_code", F.year("doc_date").alias("year")).agg(
        F.sum("quantity").cast("decimal(18,6)").alias("quantity"), F.sum("net_amount").cast("decimal(18,2)").alias("net_amount"))
    before = F.lag(F.struct("year", "quantity", "net_amount")).over(Window.partitionBy("card_code", "item_code").orderBy("year"))
    pairs = yearly.withColumn("before", before).filter("before.year = year - 1")
    # the difference times the earlier quantity is exact, so whole cents are counted from it and rounded only once
    scaled = F.expr("CAST(net_amount * before.quantity - before.net_amount * quantity AS DECIMAL(30,8))")
    cents = F.expr("CAST((200 * abs(scaled) + before.quantity) DIV (2 * before.quantity) AS DECIMAL(20,0))")
    return cast_all(pairs.withColumn("scaled", scaled).withColumns({
        "avg_price": F.round(F.col("net_amount") / F.col("quantity"), 6),
        "previous_price": F.round(F.col("before.net_amount") / F.col("before.quantity"), 6),
        "variance": F.when(F.col("scaled") < 0, -cents).otherwise(cents) / 100}), VARIANCE)


def _reported_sql() -> str:
    kinds = (*SALES_KINDS, *PURCHASE_KINDS)
    lines = " UNION ALL ".join(
        f"SELECT '{k}' AS doc_kind, doc_entry, item_code, line_total FROM ({BRONZE_TABLE_SQL[f'{k}_lines']})" for k in kinds)
    heads = " UNION ALL ".join(
        f"SELECT '{k}' AS doc_kind, doc_entry, canceled, {'doc_status' if k == 'receipt' else 'NULL'} AS doc_status, "
        f"card_code, doc_num, series FROM ({BRONZE_TABLE_SQL[f'{k}s']})" for k in kinds)
    return f"""
WITH l AS ({lines}), h AS ({heads})
SELECT l.doc_kind, CASE WHEN h.doc_entry IS NULL THEN 'no header' WHEN canceled IS DISTINCT FROM 'N' THEN 'not live'
  WHEN l.doc_kind = 'receipt' AND doc_status IS DISTINCT FROM 'O' THEN 'not open'
  WHEN l.doc_kind IN ('invoice', 'credit_note') THEN CASE
    WHEN card_code IS NULL OR card_code NOT IN (SELECT card_code FROM ({BRONZE_TABLE_SQL['customers']})) THEN 'unknown customer'
    WHEN doc_num IS NULL OR coalesce(try_cast(doc_num AS BIGINT) IN (80002985, 80002986, 80002987), false) THEN 'excluded number' ELSE 'reported' END
  WHEN coalesce(series_name, 'HO') = 'HO' THEN 'excluded series' WHEN coalesce(item_code, 'NULL') = 'NULL' THEN 'no item' ELSE 'reported' END,
  count(*), coalesce(sum(line_total), 0)
FROM l LEFT JOIN h ON l.doc_kind = h.doc_kind AND l.doc_entry = h.doc_entry LEFT JOIN doc_series s ON h.series = s.series GROUP BY 1, 2"""


# Cross-check SQL (DuckDB). Prices and variances are floating-point numbers there, so they agree to about a cent.
REPORTED_AMOUNTS_SQL = _reported_sql()
PRICE_VARIANCE_SQL = f"""
WITH y AS (SELECT h.card_code, l.item_code, year(l.doc_date) AS year, sum(l.quantity) AS q, sum(l.net_amount) AS n
  FROM ({PURCHASE_LINES_SQL}) l JOIN ({BRONZE_TABLE_SQL['ap_invoices']}) h ON l.doc_entry = h.doc_entry
  WHERE l.doc_kind = 'ap_invoice' AND l.doc_date IS NOT NULL AND l.net_amount IS NOT NULL AND l.quantity > 0 AND h.card_code IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT a.card_code, a.item_code, a.year, a.q, a.n, a.n / a.q, b.n / b.q, a.n - b.n / b.q * a.q
FROM y a JOIN y b ON a.card_code = b.card_code AND a.item_code = b.item_code AND a.year = b.year + 1"""
