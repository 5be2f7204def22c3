"""The daily sales stream and the tables that single jobs store, on a tiny made-up extract."""

import datetime as dt
from decimal import Decimal as D

from builders import BASE, T0, header, line, write_extract
from conftest import bag
from ledgerflow.plans import jobs, publishing
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore
from ledgerflow.streaming.daily_sales import stream_daily_sales

JANUARY = dt.date(2024, 1, 1)


def _add_run(spark, folder, scratch, name, **tables):
    """Land further rows beside the feeds that ``folder`` already has."""
    more = write_extract(spark, f"{scratch}/{name}", **tables)
    for feed in ("doc_headers", "doc_lines", "partners", "item_master"):
        spark.read.parquet(f"{more}/{feed}.parquet").write.mode("append").parquet(f"{folder}/{feed}.parquet")


def test_daily_sales_follow_runs_of_every_feed(spark, scratch):
    folder = write_extract(spark, f"{scratch}/src", [header("invoice", 1)], [line("invoice", 1, 0)])
    root = f"{scratch}/w"
    first = stream_daily_sales(spark, folder, root).collect()
    assert [(r["doc_date"], r["item_bucket"], r["net_sales"]) for r in first] == [(JANUARY, "IA", D("100.00"))]
    # run 2 brings no header, only the item's move to another group
    moved = dict(BASE["item_master"][0], batch_id=2, extracted_at=T0 + dt.timedelta(1), group_code=101)
    _add_run(spark, folder, scratch, "two", partners=[], item_master=[moved])
    second = stream_daily_sales(spark, folder, root).collect()
    assert [(r["item_bucket"], r["net_sales"]) for r in second] != [("IA", D("100.00"))] and len(second) == 1
    # an invoice of run 1 that lands last doesn't take the table back to run 1
    _add_run(spark, folder, scratch, "late", doc_headers=[header("invoice", 2)], doc_lines=[line("invoice", 2, 0)],
             partners=[], item_master=[])
    third = stream_daily_sales(spark, folder, root)
    assert bag(third.collect()) == bag(jobs.daily_sales(spark, folder).select(*third.columns).collect())
    assert [(r["item_bucket"], r["net_sales"]) for r in third.collect()] == [(second[0]["item_bucket"], D("200.00"))]


def test_profit_centres_and_goods_returns_are_stored_and_logged(spark, scratch):
    sheet = [dict(center_code=" PC1 ", center_name="Main", warehouse="W1"), dict(center_code=" ", center_name=None, warehouse="")]
    folder = write_extract(
        spark, f"{scratch}/src", [header("receipt", 1), header("goods_return", 2)],
        [line("receipt", 1, 0), line("goods_return", 2, 0, quantity=D("3"))], profit_centers=sheet)
    root = f"{scratch}/w"
    assert [tuple(r) for r in publishing.store_profit_centers(spark, folder, root).collect()] == [("PC1", "Main", "W1")]
    rows = publishing.store_purchases_with_goods_returns(spark, folder, root)
    assert sorted(r["quantity"] for r in rows.collect()) == [D("-3"), D("2")]
    store = TableStore(spark, root)
    assert store.read("bronze.profit_centers").count() == 1
    assert store.read("silver.purchases_with_goods_returns").select("load_date").distinct().count() == 1
    log = Control(store).run_log().filter("status = 'success'").collect()
    assert {(r["table_name"], r["row_count"]) for r in log} == {
        ("bronze.profit_centers", 1), ("silver.purchases_with_goods_returns", 2)}
