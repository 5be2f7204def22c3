"""Price variance and demand forecasts, and the rules of ageing and partner periods, on made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from builders import BASE, header, line, write_extract
from conftest import duck_views
from ledgerflow.operators import demand, differences
from ledgerflow.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_variance_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.purchase_price_variance(spark, root).collect()}
    want = {r[:3]: r[3:] for r in duck_views(root).execute(differences.PRICE_VARIANCE_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, (quantity, net, *prices) in got.items():
        assert (quantity, net) == want[key][:2]
        assert [float(p) for p in prices] == pytest.approx([float(p) for p in want[key][2:]], abs=0.0051)


def test_price_variance_is_rounded_once(spark):
    # 10.00 for 3 pieces, then 10.00 for 2.9985: 10 - 9.995 = 0.005, half a cent
    years = [(2023, D("3"), D("10")), (2024, D("2.9985"), D("10")), (2026, D("1"), D("9"))]
    lines = spark.createDataFrame([("ap_invoice", y, dt.date(y, 5, 1), "I1", q, n) for y, q, n in years],
                                  "doc_kind string, doc_entry bigint, doc_date date, item_code string, quantity decimal(18,6), net_amount decimal(18,2)")
    headers = spark.createDataFrame([("ap_invoice", y, "S1") for y, _, _ in years], "doc_kind string, doc_entry bigint, card_code string")
    assert [tuple(r) for r in differences.price_variance(lines, headers).collect()] == [
        ("S1", "I1", 2024, D("2.9985"), D("10"), D("3.335001"), D("3.333333"), D("0.01"))]


def test_balances_stem_from_the_newest_invoices(spark, scratch):
    dates = [dt.date(2024, 12, 20), dt.date(2024, 11, 20), dt.date(2024, 1, 1), dt.date(2025, 2, 1)]
    hs = [header("invoice", i, doc_date=d, doc_total=D(100)) for i, d in enumerate(dates)] + [header("invoice", 9, canceled="Y")]
    root = write_extract(spark, f"{scratch}/src", hs)
    assert [tuple(r) for r in jobs.receivables_aging(spark, root).collect()] == [("C1", 500, 200, 100, 0, 100, 100)]
    assert [tuple(r) for r in jobs.receivables_aging(spark, root, dt.date(2025, 2, 28)).collect()] == [("C1", 500, 100, 0, 100, 200, 100)]


def test_sales_count_for_the_agent_of_the_posting_day(spark, scratch):
    partner = BASE["partners"][0]
    partners = [partner, partner | {"batch_id": 370, "agent_code": "A2"}, partner | {"batch_id": 380, "agent_code": "A2", "balance": None},
                partner | {"batch_id": 400}]
    lists = BASE["code_lists"] + [dict(list_name="agents", code="A2", name=None)]
    # runs 366, 375 and 405 take place on these days; the last invoice has no date
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 10), dt.date(2024, 2, 9), None]
    root = write_extract(spark, f"{scratch}/src", [header("invoice", i, doc_date=d) for i, d in enumerate(days)],
                         [line("invoice", i, 0, line_total=D(10 ** i)) for i in range(4)], partners=partners, code_lists=lists)
    assert [tuple(r[1:3]) for r in jobs.partner_history(spark, root).orderBy("from_batch_id").collect()] == [(1, 369), (370, 399), (400, None)]
    got = {tuple(r[:4]) for r in jobs.agent_sales_at_posting(spark, root).collect()}
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == {(january, "A1", "Agent One", D(1)), (january, "A2", "Branch", D(10)), (february, "A1", "Agent One", D(100)),
                   (None, "A1", "Agent One", D(1000))}


def test_forecast_follows_level_and_season(spark):
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(24)]
    rows = [("IA", item, "W1", day, D(size * (30 if day.month <= 3 else 10)))
            for item, size, since in (("old", 5, 0), ("new", 2, 20)) for i, day in enumerate(months) if i >= since]
    rows += [("IA", "rare", "W1", months[11], D(12)), ("IA", "back", "W1", months[23], D(-3)), ("IA", "NULL", "W1", months[3], D(900)),
             ("IA", "lost", None, months[3], D(900)), ("IA", "odd", "W1", None, D(900)), ("IA", "none", "W1", months[3], None)]
    lines = spark.createDataFrame(rows, "item_bucket string, item_code string, warehouse string, doc_date date, quantity decimal(18,6)")
    got = {(r["item_code"], r["month_start"].month): float(r["quantity"]) for r in demand.forecast_demand(lines, months=4).collect()}
    assert {item for item, _ in got} == {"old", "new", "rare", "back"} and len(got) == 16
    for item, size in (("old", 5), ("new", 2)):
        assert [got[item, m] for m in (1, 2, 3, 4)] == pytest.approx([size * 30] * 3 + [size * 10], rel=0.12)
    assert got["back", 1] == 0 and 0 < got["rare", 4] < 1.5
    assert demand.forecast_demand(lines.limit(0)).count() == 0
