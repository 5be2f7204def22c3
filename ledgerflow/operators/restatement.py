"""How far net sales of a month moved after the month was closed and reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import cast_all, month_start, parse_columns
from ledgerflow.operators.current import header_policy
from ledgerflow.operators.silver import SALES_KINDS, reported_sales_documents
from ledgerflow.operators.upsert import SEQ, fold_history
from ledgerflow.rules import DEFAULT_RULES, FIRST_RUN_EVE, Rules

RESTATED = parse_columns(
    "month_start date, reported_net_sales decimal(18,2), net_sales decimal(18,2), "
    "restatement decimal(18,2), late_net_sales decimal(18,2)")
DOC = ["doc_kind", "doc_entry"]


def close_run(month: str, close_day: int) -> Column:
    """The run on the ``close_day``-th day of the month after ``month``; runs are numbered by day."""
    return F.datediff(F.date_add(F.add_months(month, 1), close_day - 1), F.lit(FIRST_RUN_EVE))


def reported_at_close(headers: DataFrame, lines: DataFrame, customers: DataFrame, close_day: int, rules: Rules) -> DataFrame:
    """Net sales per ``month`` from the documents and lines delivered up to its close run.

    A document can only count in months that one of its header rows is dated in,
    so each is folded once for each of these, mostly one, and not once for each
    month of the calendar.
    """
    dated = headers.select(*DOC, SEQ, month_start("doc_date").alias("month")).filter(F.col(SEQ) <= close_run("month", close_day))
    by_close = F.col(SEQ) <= close_run("month", close_day)
    narrow = headers.select(*DOC, SEQ, "doc_date", "update_date", "canceled", "doc_num", "card_code")
    known = narrow.join(dated.select(*DOC, "month").distinct(), DOC).filter(by_close)
    closed = fold_history(known, (*DOC, "month"), header_policy(), "update_date", scope=("doc_kind",))
    counted = reported_sales_documents(closed, rules).filter(month_start("doc_date") == F.col("month")).join(
        customers.select("card_code"), "card_code", "left_semi").select(*DOC, "month")
    amounts = lines.select(*DOC, "line_num", SEQ, "line_total").join(counted, DOC).filter(by_close)
    latest = amounts.groupBy(*DOC, "month", "line_num").agg(F.max_by("line_total", SEQ).alias("line_total"))
    signed = F.when(F.col("doc_kind") == "credit_note", -F.col("line_total")).otherwise(F.col("line_total"))
    return latest.groupBy("month").agg(F.sum(signed).alias("reported"))


def restated_sales(headers: DataFrame, lines: DataFrame, customers: DataFrame, fact: DataFrame, trend: DataFrame,
                   close_day: int = 7, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Net sales per month as reported at its close and as they stand now.

    ``headers`` and ``lines`` are staged runs, ``customers``, ``fact`` (sales) and
    ``trend`` (monthly) the current state. ``late_net_sales`` is what documents
    add that had no header yet at the close; documents changed or cancelled later
    show in ``restatement`` only.
    """
    headers, lines = (rows.filter(F.col("doc_kind").isin(*SALES_KINDS)) for rows in (headers, lines))
    reported = reported_at_close(headers, lines, customers, close_day, rules)
    first = headers.groupBy(*DOC).agg(F.min(SEQ).alias("first_run"))
    late = fact.select(*DOC, F.col("month_start").alias("month"), "net_sales").join(first, DOC).filter(
        F.col("first_run") > close_run("month", close_day)).groupBy("month").agg(F.sum("net_sales").alias("late"))
    months = trend.select("month_start", "net_sales", F.col("month_start").alias("month"))
    df = months.join(reported, "month", "left").join(late, "month", "left").fillna(0, ["reported", "late"])
    return cast_all(df.select("month_start", F.col("reported").alias("reported_net_sales"), "net_sales",
                              (F.col("net_sales") - F.col("reported")).alias("restatement"),
                              F.col("late").alias("late_net_sales")), RESTATED)
