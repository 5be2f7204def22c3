"""Build a small extract folder from a few hand-written rows (all made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

from ledgerflow.schemas import FEED_SCHEMAS

T0 = dt.datetime(2024, 1, 1, 22, 0)


def header(kind, entry, batch=1, **kw):
    row = dict(doc_entry=entry, doc_kind=kind, batch_id=batch,
               extracted_at=T0 + dt.timedelta(days=batch - 1), doc_num=str(1000 + entry),
               doc_date=dt.date(2024, 1, 1), update_date=dt.datetime(2024, 1, 1, 8),
               card_code="C1", card_name="Cust One", doc_total=D("112.00"), canceled="N",
               doc_type="I", series=2, doc_status="O", from_warehouse=None)
    row.update(kw)
    return row


def line(kind, entry, num, batch=1, **kw):
    row = dict(doc_entry=entry, doc_kind=kind, line_num=num, batch_id=batch, item_code="I1",
               description="Item one", quantity=D("2"), price=D("50"), list_price=D("19.995"),
               discount_pct=D("12.5"), stock_price=D("30"), line_total=D("100.00"),
               gross_profit=D("40.00"), warehouse="W1", from_warehouse=None)
    row.update(kw)
    return row


BASE = {
    "partners": [dict(card_code="C1", batch_id=1, extracted_at=T0, card_name="Cust One",
                      card_type="C", balance=D("500.00"), agent_code="A1",
                      sales_class_code="SC1", credit_limit=D("1000.00"))],
    "item_master": [dict(item_code="I1", batch_id=1, extracted_at=T0, item_name="Item one",
                         group_code=100, class_code="K1", category_code=None,
                         subcategory_code=None, subcategory2_code=None, supplier_code=None)],
    "item_groups": [dict(group_code=100, group_name="IA"), dict(group_code=101,
                                                                 group_name="OMNI")],
    "doc_series": [dict(series=1, series_name="HO"), dict(series=2, series_name="BR-NORTH")],
    "code_lists": [dict(list_name="agents", code="A1", name="Agent One"),
                   dict(list_name="sales_classes", code="SC1", name="Retail"),
                   dict(list_name="item_classes", code="K1", name="Class K")],
    "warehouses": [dict(warehouse="W1", warehouse_name=" Main ", location_code=1),
                   dict(warehouse="W2", warehouse_name=None, location_code=None)],
    "locations": [dict(location_code=1, location_name="Harbor ")],
    "profit_centers": [dict(center_code="PC1", center_name="Main", warehouse="W1")],
    "opening_stock": [dict(warehouse="W1", segment="IA", amount=D("1000"))],
}


def write_extract(spark, folder, doc_headers=(), doc_lines=(), **tables):
    """Write every feed of an extract folder; unspecified tables take the base rows."""
    data = dict(BASE, doc_headers=list(doc_headers), doc_lines=list(doc_lines), **tables)
    for name, schema in FEED_SCHEMAS.items():
        rows = [tuple(r.get(f) for f in schema.fieldNames()) for r in data[name]]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
