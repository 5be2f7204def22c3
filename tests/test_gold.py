"""Gold consistency: ledgers balance, balances roll, reports add up to the fact."""

from decimal import Decimal as D

import pytest
from builders import header, line, write_extract
from pyspark.sql import functions as F

from ledgerflow.operators import current
from ledgerflow.plans import jobs
from ledgerflow.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.001")


def test_reconciliation_is_zero(wh):
    rows = wh.inventory_reconciliation.collect()
    assert rows and all(r["difference"] == 0 for r in rows)


def test_each_beginning_is_the_previous_ending(wh):
    rows = sorted(wh.rolling_balances.collect(),
                  key=lambda r: (r["warehouse"], r["segment"], r["month_start"]))
    months = wh.dim_date.count()
    pairs = {}
    for r in rows:
        pairs.setdefault((r["warehouse"], r["segment"]), []).append(r)
    for seq in pairs.values():
        assert len(seq) == months
        for prev, cur in zip(seq, seq[1:]):
            assert cur["beginning"] == prev["ending"]
        for r in seq:
            assert r["ending"] == r["beginning"] + r["net"]


def test_transfer_legs_cancel(wh):
    legs = wh.inventory_flow.filter("doc_kind = 'transfer'").groupBy(
        "doc_entry", "line_num").agg({"amount": "sum", "*": "count"}).collect()
    assert all(r["sum(amount)"] == 0 for r in legs if r["count(1)"] == 2)


def test_flows_regroup_without_loss(wh):
    a = wh.monthly_flow.agg({"net": "sum"}).first()[0]
    b = wh.flow_by_segment.agg({"net": "sum"}).first()[0]
    c = wh.inventory_flow.agg({"amount": "sum"}).first()[0]
    assert a == b == c


def test_statement_identity(wh):
    for r in wh.inventory_statement.collect():
        assert r["ending"] == (r["beginning"] + r["purchases"] + r["transfers_in"]
                               - r["transfers_out"] - r["sales_at_cost"])


def test_reports_add_up_to_the_fact(spark, data_dir, wh):
    root = f"{data_dir}/sf0.001"
    total = wh.fact_sales.agg({"net_sales": "sum"}).first()[0]
    by_bucket = jobs.sales_and_returns_by_group(spark, root).collect()
    assert sum(r["net_sales"] for r in by_bucket) == total
    agents = jobs.agent_performance(spark, root).collect()
    assert sum(r["net_sales"] for r in agents) == total
    assert abs(sum(r["share_pct"] for r in agents) - D(100)) < D("0.001")
    ranks = sorted(agents, key=lambda r: r["sales_rank"])
    assert ranks[0]["sales_rank"] == 1
    assert all(a["net_sales"] >= b["net_sales"] for a, b in zip(ranks, ranks[1:]))
    monthly = jobs.sales_trend_monthly(spark, root).collect()
    assert sum(r["net_sales"] for r in monthly) == total
    yearly = jobs.sales_trend_yearly(spark, root).collect()
    assert sum(r["net_sales"] for r in yearly) == total
    classes = jobs.sales_by_class(spark, root).collect()
    assert sum(r["net_sales"] for r in classes) == total


def test_sketches_within_bounds(spark, data_dir, wh):
    root = f"{data_dir}/sf0.001"
    exact = {r["month_start"]: r["n"] for r in wh.fact_sales.groupBy("month_start").agg(
        F.count_distinct("card_code").alias("n")).collect()}
    approx = {r["month_start"]: r["buying_customers"]
              for r in jobs.approx_buying_customers_by_month(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    fact = wh.fact_sales.select("item_code").collect()
    n = len(fact)
    shares = {}
    for (code,) in fact:
        shares[code] = shares.get(code, 0) + 1 / n
    got = {r["item_code"]: r["share"] for r in jobs.frequent_items(spark, root).collect()}
    assert all(c in got for c, s in shares.items() if s >= 0.02)
    assert all(shares[c] >= 0.01 and abs(got[c] - shares[c]) <= 0.005 for c in got)


def test_documents_that_one_transform_reads_are_not_written(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(current, "materialize", lambda df: written.append(df.columns) or df)
    root = write_extract(spark, scratch, [header("invoice", 1)], [line("invoice", 1, 0)])
    assert jobs.inventory_flow(spark, root).count() == 1
    assert written and not [columns for columns in written if "doc_entry" in columns]


def test_current_lines_are_shuffled_once_for_their_documents(spark, scratch, capsys):
    root = write_extract(spark, scratch, [], [line("invoice", 1, 0), line("invoice", 1, 1)])
    lines = current.current_lines(Warehouse(spark, root).staged("doc_lines"))
    lines.groupBy("doc_kind", "doc_entry").count().explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
