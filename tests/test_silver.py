"""Hand-computed cases of the silver sales, purchases and transfers rules."""

from decimal import Decimal as D

import pytest
from builders import BASE, header, line, write_extract
from ledgerflow.plans import jobs


def _sales(spark, folder, collapse=True):
    f = jobs.silver_sales if collapse else jobs.sales_lines
    return {r["doc_num"]: r for r in f(spark, folder).collect()}


def test_sales_cases(spark, scratch):
    hs = [
        header("invoice", 1),                                   # plain invoice
        header("invoice", 2),                                   # two twin lines
        header("credit_note", 3),                               # credit
        header("invoice", 4),                                   # zero total
        header("invoice", 5),                                   # no lines
        header("invoice", 6, canceled="Y"),                     # cancelled
        header("invoice", 7, doc_num="080002985"),              # excluded number
        header("invoice", 8, card_code="NOPE"),                 # unknown customer
        header("invoice", 9, doc_num=None),                     # null number
        header("invoice", 10, canceled="N "),                   # trimmed flag is live
    ]
    ls = [line("invoice", 1, 0), line("invoice", 2, 0), line("invoice", 2, 1),
          line("credit_note", 3, 0),
          line("invoice", 4, 0, line_total=D("0.00"), gross_profit=D("-60.00")),
          line("invoice", 6, 0), line("invoice", 7, 0), line("invoice", 8, 0),
          line("invoice", 10, 0, item_code="UNKNOWN")]
    folder = write_extract(spark, f"{scratch}/x", hs, ls)
    rows = _sales(spark, folder)
    assert set(rows) == {"1001", "1002", "1003", "1004", "1005", "1010"}
    inv = rows["1001"]
    assert (inv["net_sales"], inv["gross_profit"], inv["gp_percent"], inv["sales_at_cost"]) == (
        D("100.00"), D("40.00"), D("40.000000"), D("60.000000"))
    assert inv["item_bucket"] == "IA" and inv["agent"] == "Agent One"
    assert inv["item_class"] == "Class K" and inv["item_category"] == "<BLANK>"
    assert inv["doc_label"] == "IN 1001" and inv["tr_type"] == "Invoice"
    twin = rows["1002"]
    assert (twin["net_sales"], twin["gp_percent"], twin["quantity"]) == (
        D("200.00"), D("20.000000"), D("2.000000"))
    cn = rows["1003"]
    assert cn["doc_total"] == D("112.00") and cn["net_sales"] == D("-100.00")
    assert (cn["gp_percent"], cn["quantity"], cn["sales_at_cost"]) == (
        D("-40.000000"), D("-2.000000"), D("-60.000000"))
    assert cn["customer_balance"] == D("-500.00") and cn["doc_label"] == "CN 1003"
    assert rows["1004"]["gp_percent"] == D("0E-6")
    empty = rows["1005"]
    assert empty["net_sales"] is None and empty["gp_percent"] is None
    assert (empty["item_code"], empty["item_bucket"], empty["group_code"]) == (
        "<BLANK>", "Others", "0")
    assert rows["1010"]["item_bucket"] == "Others" and rows["1010"]["group_name"] == "<BLANK>"
    lines = jobs.sales_lines(spark, folder).collect()
    assert sum(1 for r in lines if r["doc_num"] == "1002") == 2
    total = sum((r["net_sales"] or 0) for r in lines)
    assert total == D("100") + D("200") - D("100") + D("0") + D("100")


def test_purchase_rounding_and_filters(spark, scratch):
    hs = [header("ap_invoice", 1), header("ap_invoice", 2), header("ap_credit", 3),
          header("receipt", 4), header("receipt", 5, doc_status="C"),
          header("ap_invoice", 6, series=1), header("ap_invoice", 7, series=99),
          header("ap_invoice", 8), header("ap_invoice", 9)]
    q = dict(quantity=D("3"))
    ls = [line("ap_invoice", 1, 0, **q), line("ap_invoice", 2, 0, **q),
          line("ap_invoice", 2, 1, **q), line("ap_credit", 3, 0, **q),
          line("receipt", 4, 0, **q), line("receipt", 5, 0, **q),
          line("ap_invoice", 6, 0, **q), line("ap_invoice", 7, 0, **q),
          line("ap_invoice", 8, 0, item_code="NULL", **q),
          line("ap_invoice", 9, 0, discount_pct=None, **q)]
    folder = write_extract(spark, f"{scratch}/p", hs, ls)
    rows = {r["doc_num"]: r for r in jobs.silver_purchases(spark, folder).collect()}
    assert set(rows) == {"1001", "1002", "1003", "1004", "1009"}
    assert (rows["1001"]["gross_amount"], rows["1001"]["net_amount"]) == (D("59.99"), D("52.50"))
    assert rows["1002"]["net_amount"] == D("105.00")
    cr = rows["1003"]
    assert (cr["quantity"], cr["discount_pct"], cr["net_amount"]) == (
        D("-3.000000"), D("-12.500000"), D("-52.50"))
    assert rows["1009"]["net_amount"] is None
    per_line = jobs.purchase_lines(spark, folder).collect()
    assert len(per_line) == 6


def test_transfers_collapse_twins(spark, scratch):
    hs = [header("transfer", 1, card_code=None, doc_total=None, canceled=None),
          header("transfer", 2, canceled="Y")]
    t = dict(quantity=D("5"), from_warehouse="W2", line_total=None)
    ls = [line("transfer", 1, 0, **t), line("transfer", 1, 1, **t),
          line("transfer", 2, 0, item_code=None, **t), line("transfer", 3, 0, **t)]
    folder = write_extract(spark, f"{scratch}/t", hs, ls)
    collapsed = jobs.silver_transfers(spark, folder).collect()
    assert len(collapsed) == 2
    per_line = jobs.transfer_lines(spark, folder).collect()
    assert len(per_line) == 3
    null_item = [r for r in per_line if r["item_code"] is None][0]
    assert null_item["item_bucket"] == "Others"
    assert {r["to_warehouse"] for r in per_line} == {"W1"}


@pytest.mark.parametrize("build", [jobs.silver_sales, jobs.silver_purchases, jobs.silver_transfers])
def test_lines_of_a_frequent_item_are_split_over_tasks(spark, scratch, capsys, build):
    kinds = ("invoice", "ap_invoice", "transfer")
    items = [dict(BASE["item_master"][0], item_code=f"I{n}") for n in range(1, 41)]
    root = write_extract(
        spark, scratch, [header(k, e) for k in kinds for e in range(1, 101)],
        [line(k, e, n, item_code="I1" if n < 16 else f"I{(e * 4 + n) % 40 + 1}", description=f"{e} {n}")
         for k in kinds for e in range(1, 101) for n in range(20)], item_master=items)
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = build(spark, root)
        assert len(df.collect()) == 2000
        df.explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
