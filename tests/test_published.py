"""Published results, incremental extracts and refreshes, restatement, baskets and segments, on made-up rows."""

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from builders import header, line, write_extract
from conftest import bag
from ledgerflow.operators import customers
from ledgerflow.plans import extracts, fact_months, jobs, loads, publishing
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sinks.checkpoints import shared_folder
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore

JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_restated_sales_separates_late_documents_from_changed_ones(spark, scratch):
    # January 2024 closes with run 403, the 7th of February
    hs = [header("invoice", 1, 390), header("invoice", 2, 420)]
    ls = [line("invoice", 1, 0, 390), line("invoice", 1, 0, 410, line_total=D("150")), line("invoice", 2, 0, 420, line_total=D("30"))]
    rows = jobs.restated_sales(spark, write_extract(spark, f"{scratch}/src", hs, ls)).collect()
    assert [tuple(r) for r in rows] == [(JANUARY, D("100.00"), D("180.00"), D("80.00"), D("30.00"))]


def test_items_bought_together(spark, scratch):
    hs = [header("invoice", i) for i in range(1, 5)]
    ls = [line("invoice", i, 0) for i in range(1, 5)] + [line("invoice", i, 1, item_code="I2") for i in range(1, 4)]
    ls += [line("invoice", i, 2, item_code="NULL") for i in range(1, 5)] + [line("invoice", 1, 3), line("invoice", 4, 4, item_code="I3")]
    rows = jobs.items_bought_together(spark, write_extract(spark, f"{scratch}/src", hs, ls)).collect()
    assert [tuple(r) for r in rows] == [("I1", "I2", 3, 0.75, 1.0, 1.0)]


def test_segments_hold_similar_customers(spark):
    rows, last = [], dt.date(2024, 12, 31)
    for group, (days, invoices, sales) in enumerate([(0, 50, 90000), (10, 20, 9000), (100, 5, 900), (300, 2, 90), (600, 1, 5)]):
        for twin in "ab":
            rows += [("invoice", 100 * group + i, 0, f"{group}{twin}", last - dt.timedelta(days), D(sales)) for i in range(invoices)]
    lines = spark.createDataFrame(rows, "doc_kind string, doc_entry int, line_num int, card_code string, doc_date date, net_sales decimal(18,2)")
    got = {r["card_code"]: r for r in customers.customer_segments(lines).collect()}
    assert {c: r["segment"] for c, r in got.items()} == {f"{g}{t}": g + 1 for g in range(5) for t in "ab"}
    assert got["2a"]["recency_days"] == 100 and got["2a"]["invoices"] == 5 and got["2a"]["net_sales"] == D("4500.00")
    assert customers.customer_segments(lines.filter("false")).count() == 0


def test_reused_lines_have_only_what_facts_and_calendar_read(spark, scratch):
    hs = [header("invoice", 1), header("ap_invoice", 2), header("transfer", 3, from_warehouse="W1")]
    folder = write_extract(spark, f"{scratch}/src", hs, [line(h["doc_kind"], h["doc_entry"], 0, from_warehouse="W2") for h in hs])
    kept, whole = Warehouse(spark, folder, reuse=True), Warehouse(spark, folder)
    for lines in ("sales_lines", "purchase_lines", "transfer_lines"):
        assert "description" not in getattr(kept, lines).columns and "description" in getattr(whole, lines).columns
    for table in ("fact_sales", "fact_purchases", "fact_transfers", "dim_date"):
        rows = bag(getattr(kept, table).collect())
        assert rows and rows == bag(getattr(whole, table).collect())


def test_changed_months_compare_hashes_but_see_a_value_change_its_column(spark):
    schema = "id int, month_start date, a string, b string"
    old = spark.createDataFrame([(1, JANUARY, "x", None), (2, JANUARY, "y", None), (3, JANUARY, None, None)], schema)
    new = spark.createDataFrame([(1, JANUARY, None, "x"), (2, JANUARY, "y", None), (4, FEBRUARY, None, None)], schema)
    changes = fact_months.changed_months(old, new, ("id",))
    assert bag(changes.collect()) == bag([(JANUARY, 0, 1, 1), (FEBRUARY, 1, 0, 0)])
    assert "xxhash64" in changes._jdf.queryExecution().optimizedPlan().toString()


def test_refresh_replaces_changed_months_only(spark, scratch):
    february = dt.date(2024, 2, 9)
    hs = [header("invoice", 1), header("invoice", 2, doc_date=february), header("invoice", 3, 2, doc_date=None)]
    ls = [line("invoice", 1, 0), line("invoice", 1, 1), line("invoice", 1, 1, 2, warehouse=None), line("invoice", 2, 0), line("invoice", 3, 0, 2)]
    folder, root = write_extract(spark, f"{scratch}/src", hs, ls), f"{scratch}/w"
    first = fact_months.refresh_changed_months(spark, folder, root, until_batch=1)
    assert bag(first.collect()) == bag([("fact_sales", JANUARY, 2, 0, 0), ("fact_sales", FEBRUARY, 1, 0, 0)])
    store = TableStore(spark, root)
    before = store.versions()
    second = fact_months.refresh_changed_months(spark, folder, root)
    assert bag(second.collect()) == bag([("fact_sales", JANUARY, 0, 0, 1), ("fact_sales", None, 1, 0, 0)])
    after = store.versions()
    assert after["gold.fact_sales_2024_02"] == before["gold.fact_sales_2024_02"]
    want = Warehouse(spark, folder).fact_sales
    assert bag(fact_months.stored_fact(store, "fact_sales", want).collect()) == bag(want.collect())
    assert fact_months.refresh_changed_months(spark, folder, root).count() == 0


def test_extract_starts_from_marks_and_saves_new_ones(spark, scratch):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    hs = [header("invoice", 1, 1, update_date=day[0]), header("invoice", 2, 1, update_date=day[1]),
          header("invoice", 3, 2, update_date=day[2]), header("invoice", 4, 1, update_date=None), header("goods_return", 1, 1)]
    hs.append(hs[2])  # a repeated delivery: both rows count, its lines once
    ls = [line("invoice", i, 0, 1 + (i == 3)) for i in (1, 2, 3)]
    folder, root = write_extract(spark, f"{scratch}/src", hs, ls), f"{scratch}/w"
    loads.nightly_bronze_load(spark, folder, root, until_batch=1, tables=["invoices"])
    got = {r["doc_kind"]: tuple(r)[1:] for r in extracts.extract_from_checkpoints(spark, folder, root).collect()}
    assert got["invoice"] == (day[1], 4, 2, day[2])
    assert got["goods_return"][:3] == (None, 1, 0)
    assert TableStore(spark, root).read("landing.changed_lines").count() == 2
    again = {r["doc_kind"]: tuple(r)[1:] for r in extracts.extract_from_checkpoints(spark, folder, root).collect()}
    assert again["invoice"] == (day[2], 3, 1, day[2])


def test_published_tables_change_together_or_not_at_all(spark, scratch):
    store = TableStore(spark, f"{scratch}/w")
    compared = spark.createDataFrame([("a", 0), ("b", 2)], "name string, difference int")
    audits = {"balances": lambda: compared, "nothing": lambda: compared.select("name").filter("false")}
    for _ in range(2):
        assert bag(publishing.store_findings(spark, audits, store.root).collect()) == bag([("balances", 1), ("nothing", 0)])
    assert store.read("quality.balances").count() == 2 and store.read("quality.nothing").count() == 0
    assert bag(store.superseded().select("table_name").collect()) == bag([("quality.balances",), ("quality.nothing",)])
    before = store.versions()
    with pytest.raises(Exception, match="missing"):
        publishing.store_findings(spark, audits | {"broken": lambda: compared.select("missing")}, store.root)
    assert store.versions() == before
    assert Control(store).run_log().filter("status = 'failed' AND table_name = 'quality.broken'").count() == 1


def test_cluster_without_a_shared_folder_is_refused():
    def session(master, folder=None):
        settings = {"spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": "/made-up/warehouse"}
        return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: settings[name] or default),
                               sparkContext=SimpleNamespace(master=master))

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session("spark://made-up:7077"))
    assert shared_folder(session("spark://made-up:7077", "s3a://made-up/shared/")) == "s3a://made-up/shared"
    assert shared_folder(session("local[4]")) == "/made-up/warehouse"
