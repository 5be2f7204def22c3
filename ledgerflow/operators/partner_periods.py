"""What was valid for a business partner at a time, and sales credited to the agent of that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import rules as R
from ledgerflow.functions.expressions import cast_all, month_start, parse_columns
from ledgerflow.operators.silver import SALES_LINES_SQL
from ledgerflow.operators.staging import STAGED_PARTNERS_SQL
from ledgerflow.operators.upsert import SEQ

HISTORY = parse_columns(
    "card_code string, from_batch_id bigint, to_batch_id bigint, card_type string, agent_code string, "
    "sales_class_code string, credit_limit decimal(18,2)")
AGENT_MONTHS = parse_columns(
    "month_start date, agent_code string, agent string, net_sales decimal(18,2), profit decimal(18,2)")
TRACKED = ("card_type", "agent_code", "sales_class_code", "credit_limit")
LAST_RUN = 2 ** 31 - 1


def partner_history(partners: DataFrame) -> DataFrame:
    """Periods of runs during which a partner's type, agent, class and credit limit stayed the same.

    ``partners`` are the staged rows of all runs. A partner's periods follow each
    other without gaps; the current one has no end.
    """
    runs = Window.partitionBy("card_code").orderBy(SEQ)
    values = F.struct(*TRACKED)
    rows = partners.select("card_code", SEQ, *TRACKED).distinct().withColumns(
        {"_before": F.lag(values).over(runs), "_first": F.row_number().over(runs) == 1})
    began = rows.filter(F.col("_first") | ~values.eqNullSafe(F.col("_before")))
    return cast_all(began.withColumns({"from_batch_id": F.col(SEQ), "to_batch_id": F.lead(SEQ).over(runs) - 1}), HISTORY)


def agent_sales_at_posting(sales_lines: DataFrame, history: DataFrame, agents: DataFrame) -> DataFrame:
    """Monthly net sales and profit per agent who served the customer on the day of posting.

    A day before the customer's first period counts for that period, a missing
    one for the current period. Lines are added up per customer and day first, so
    the search for a period reads at most one row for each.
    """
    days = sales_lines.filter("line_num IS NOT NULL").groupBy("card_code", "doc_date").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("gross_profit").alias("profit"))
    first = F.min("from_batch_id").over(Window.partitionBy("card_code"))
    periods = history.select(F.col("card_code").alias("p_card_code"), F.col("agent_code").alias("p_agent_code"),
                             F.when(F.col("from_batch_id") > first, F.col("from_batch_id")).otherwise(-LAST_RUN).alias("since"),
                             F.coalesce("to_batch_id", F.lit(LAST_RUN)).alias("until"))
    posted = F.coalesce(F.datediff("doc_date", F.lit(R.FIRST_RUN_EVE)), F.lit(LAST_RUN))
    served = days.withColumn("run", posted).join(periods, F.expr("card_code = p_card_code AND run BETWEEN since AND until"))
    monthly = served.groupBy(month_start("doc_date").alias("month_start"), "p_agent_code").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("profit").alias("profit"))
    named = monthly.join(agents.select("code", "name"), F.expr("p_agent_code = code"), "left").groupBy(
        "month_start", F.coalesce("code", F.lit(R.BLANK)).alias("agent_code"), F.coalesce("name", F.lit(R.BRANCH)).alias("agent"))
    return cast_all(named.agg(F.sum("net_sales").alias("net_sales"), F.sum("profit").alias("profit")), AGENT_MONTHS)


# Cross-check SQL (DuckDB): periods as groups of equal neighbours, and an as-of search for the agent.
PARTNER_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT card_code, batch_id, card_type, agent_code, sales_class_code, credit_limit FROM ({STAGED_PARTNERS_SQL})),
n AS (SELECT *, row_number() OVER (PARTITION BY card_code ORDER BY batch_id) - row_number() OVER (
        PARTITION BY card_code, card_type, agent_code, sales_class_code, credit_limit ORDER BY batch_id) AS island FROM r),
p AS (SELECT card_code, min(batch_id) AS b, card_type, agent_code, sales_class_code, credit_limit FROM n
      GROUP BY card_code, card_type, agent_code, sales_class_code, credit_limit, island)
SELECT card_code, b, lead(b) OVER (PARTITION BY card_code ORDER BY b) - 1, card_type, agent_code, sales_class_code, credit_limit FROM p"""

AGENT_SALES_AT_POSTING_SQL = f"""
WITH h(card_code, b, e, t, agent_code, s, l) AS ({PARTNER_HISTORY_SQL}),
f AS (SELECT card_code, min(b) AS b FROM h GROUP BY card_code),
s AS (SELECT s.*, greatest(coalesce(doc_date - DATE '{R.FIRST_RUN_EVE}', 999999), f.b) AS run
      FROM ({SALES_LINES_SQL}) s JOIN f USING (card_code) WHERE line_num IS NOT NULL),
a AS (SELECT DISTINCT rtrim(code) AS code, name FROM code_lists WHERE list_name = 'agents')
SELECT date_trunc('month', doc_date)::DATE, coalesce(a.code, '<BLANK>'), coalesce(a.name, 'Branch'), sum(net_sales), sum(gross_profit)
FROM s ASOF JOIN h ON s.card_code = h.card_code AND s.run >= h.b LEFT JOIN a ON a.code = h.agent_code GROUP BY 1, 2, 3"""
