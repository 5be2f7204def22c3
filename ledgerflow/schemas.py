"""Table registry: the fixed shapes of every feed, staging area and bronze table.

Schemas are declared once here and never inferred, so staging and bronze
cannot drift apart. Each bronze table is described by a :class:`BronzeSpec`
that names its feed, the rows of that feed it takes, its key, its columns and
the upsert policy that keeps it current.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
UNIT = T.DecimalType(18, 6)
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Raw extraction feeds, one row per entity per extraction run.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "doc_headers": _schema(
        ("doc_entry", T.LongType()),
        ("doc_kind", T.StringType()),
        ("batch_id", T.LongType()),
        ("extracted_at", TS),
        ("doc_num", T.StringType()),
        ("doc_date", T.DateType()),
        ("update_date", TS),
        ("card_code", T.StringType()),
        ("card_name", T.StringType()),
        ("doc_total", MONEY),
        ("canceled", T.StringType()),
        ("doc_type", T.StringType()),
        ("series", T.IntegerType()),
        ("doc_status", T.StringType()),
        ("from_warehouse", T.StringType()),
    ),
    "doc_lines": _schema(
        ("doc_entry", T.LongType()),
        ("doc_kind", T.StringType()),
        ("line_num", T.IntegerType()),
        ("batch_id", T.LongType()),
        ("item_code", T.StringType()),
        ("description", T.StringType()),
        ("quantity", UNIT),
        ("price", UNIT),
        ("list_price", UNIT),
        ("discount_pct", UNIT),
        ("stock_price", UNIT),
        ("line_total", MONEY),
        ("gross_profit", MONEY),
        ("warehouse", T.StringType()),
        ("from_warehouse", T.StringType()),
    ),
    "partners": _schema(
        ("card_code", T.StringType()),
        ("batch_id", T.LongType()),
        ("extracted_at", TS),
        ("card_name", T.StringType()),
        ("card_type", T.StringType()),
        ("balance", MONEY),
        ("agent_code", T.StringType()),
        ("sales_class_code", T.StringType()),
        ("credit_limit", MONEY),
    ),
    "item_master": _schema(
        ("item_code", T.StringType()),
        ("batch_id", T.LongType()),
        ("extracted_at", TS),
        ("item_name", T.StringType()),
        ("group_code", T.IntegerType()),
        ("class_code", T.StringType()),
        ("category_code", T.StringType()),
        ("subcategory_code", T.StringType()),
        ("subcategory2_code", T.StringType()),
        ("supplier_code", T.StringType()),
    ),
    "item_groups": _schema(("group_code", T.IntegerType()), ("group_name", T.StringType())),
    "doc_series": _schema(("series", T.IntegerType()), ("series_name", T.StringType())),
    "code_lists": _schema(
        ("list_name", T.StringType()), ("code", T.StringType()), ("name", T.StringType())
    ),
    "warehouses": _schema(
        ("warehouse", T.StringType()),
        ("warehouse_name", T.StringType()),
        ("location_code", T.IntegerType()),
    ),
    "locations": _schema(("location_code", T.IntegerType()), ("location_name", T.StringType())),
    "profit_centers": _schema(
        ("center_code", T.StringType()),
        ("center_name", T.StringType()),
        ("warehouse", T.StringType()),
    ),
    "opening_stock": _schema(
        ("warehouse", T.StringType()), ("segment", T.StringType()), ("amount", UNIT)
    ),
}

# Feeds that only gain rows, those of later runs with a greater batch_id.
APPEND_ONLY = ("doc_headers", "doc_lines", "partners", "item_master")


@dataclass(frozen=True)
class StagingSpec:
    """How one feed lands in staging: codes to right-trim and source length limits."""

    feed: str
    trim: tuple[str, ...]
    limits: dict[str, int] = field(default_factory=dict)


# Code and flag columns lose trailing spaces; values longer than the source
# system's column width (in characters) are quarantined.
STAGING: dict[str, StagingSpec] = {
    "doc_headers": StagingSpec(
        "doc_headers",
        trim=("card_code", "canceled", "doc_type", "doc_status", "from_warehouse"),
        limits={
            "doc_num": 50,
            "card_code": 50,
            "card_name": 200,
            "canceled": 1,
            "doc_type": 20,
            "doc_status": 1,
            "from_warehouse": 100,
        },
    ),
    "doc_lines": StagingSpec(
        "doc_lines",
        trim=("item_code", "warehouse", "from_warehouse"),
        limits={"item_code": 50, "description": 200, "warehouse": 50, "from_warehouse": 50},
    ),
    "partners": StagingSpec(
        "partners",
        trim=("card_code", "card_type", "agent_code", "sales_class_code"),
        limits={
            "card_code": 50,
            "card_name": 200,
            "card_type": 20,
            "agent_code": 50,
            "sales_class_code": 50,
        },
    ),
    "item_master": StagingSpec(
        "item_master",
        trim=(
            "item_code",
            "class_code",
            "category_code",
            "subcategory_code",
            "subcategory2_code",
            "supplier_code",
        ),
        limits={
            "item_code": 50,
            "item_name": 200,
            "class_code": 50,
            "category_code": 50,
            "subcategory_code": 50,
            "subcategory2_code": 50,
            "supplier_code": 50,
        },
    ),
}

# Upsert policies.
NEWER = "newer"  # replace when strictly newer; a null version reads as 1900-01-01
NEWER_STRICT = "newer_strict"  # replace when strictly newer; a null on either side blocks
OVERWRITE = "overwrite"  # the latest run always replaces

HEADER_BASE = ("doc_entry", "batch_id", "doc_num", "doc_date", "update_date")
PARTY = ("card_code", "card_name", "doc_total", "canceled")
LINE_BASE = (
    "doc_entry",
    "line_num",
    "batch_id",
    "item_code",
    "description",
    "quantity",
    "stock_price",
    "warehouse",
)
SALES_LINE = LINE_BASE + ("line_total", "gross_profit", "price")
PURCHASE_LINE = LINE_BASE + ("line_total", "discount_pct", "list_price")


@dataclass(frozen=True)
class BronzeSpec:
    """One bronze table: where its rows come from and how they are kept current."""

    name: str
    feed: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    policy: str
    kind: str | None = None  # doc_kind selected from a document feed
    list_name: str | None = None  # list selected from code_lists
    version: str | None = None  # version column of versioned headers

    @property
    def is_header(self) -> bool:
        return self.version is not None


def _header(name, kind, extra, policy=NEWER):
    return BronzeSpec(
        name, "doc_headers", ("doc_entry",), HEADER_BASE + extra, policy, kind=kind,
        version="update_date",
    )


def _lines(name, kind, columns):
    return BronzeSpec(name, "doc_lines", ("doc_entry", "line_num"), columns, OVERWRITE, kind=kind)


def _code_list(name, list_name):
    return BronzeSpec(name, "code_lists", ("code",), ("code", "name"), OVERWRITE, list_name=list_name)


# The 24 bronze tables, in load order.
BRONZE: dict[str, BronzeSpec] = {
    s.name: s
    for s in (
        _header("invoices", "invoice", PARTY + ("doc_type", "series")),
        _lines("invoice_lines", "invoice", SALES_LINE),
        _header("credit_notes", "credit_note", PARTY + ("doc_type", "series")),
        _lines("credit_note_lines", "credit_note", SALES_LINE),
        BronzeSpec(
            "customers", "partners", ("card_code",),
            ("card_code", "batch_id", "card_name", "card_type", "balance", "agent_code",
             "sales_class_code", "credit_limit"),
            OVERWRITE,
        ),
        BronzeSpec(
            "items", "item_master", ("item_code",),
            ("item_code", "batch_id", "item_name", "group_code", "class_code", "category_code",
             "subcategory_code", "subcategory2_code", "supplier_code"),
            OVERWRITE,
        ),
        BronzeSpec("item_groups", "item_groups", ("group_code",), ("group_code", "group_name"),
                   OVERWRITE),
        BronzeSpec("series", "doc_series", ("series",), ("series", "series_name"), OVERWRITE),
        _header("transfers", "transfer", ("from_warehouse",)),
        _lines("transfer_lines", "transfer", LINE_BASE + ("from_warehouse",)),
        _header("ap_invoices", "ap_invoice", PARTY + ("series",)),
        _lines("ap_invoice_lines", "ap_invoice", PURCHASE_LINE),
        _code_list("agents", "agents"),
        _code_list("sales_classes", "sales_classes"),
        _header("sales_returns", "sales_return", PARTY),
        _header("ap_credits", "ap_credit", PARTY + ("series",), NEWER_STRICT),
        _lines("ap_credit_lines", "ap_credit", PURCHASE_LINE),
        _header("receipts", "receipt", PARTY + ("series", "doc_status"), NEWER_STRICT),
        _lines("receipt_lines", "receipt", PURCHASE_LINE),
        _code_list("item_classes", "item_classes"),
        _code_list("item_categories", "item_categories"),
        _code_list("item_subcategories", "item_subcategories"),
        _code_list("item_subcategories2", "item_subcategories2"),
        _code_list("item_suppliers", "item_suppliers"),
    )
}

# Document kinds whose headers only accept strictly newer, non-null versions.
# Goods returns have no bronze table of their own and follow the receipts' rule.
STRICT_KINDS = ("ap_credit", "receipt", "goods_return")

# Header and line columns kept for every kind when all kinds are folded together.
ALL_HEADER_COLUMNS = (
    "doc_kind", "doc_entry", "batch_id", "doc_num", "doc_date", "update_date", "card_code",
    "card_name", "doc_total", "canceled", "doc_type", "series", "doc_status", "from_warehouse",
)
ALL_LINE_COLUMNS = (
    "doc_kind", "doc_entry", "line_num", "batch_id", "item_code", "description", "quantity",
    "price", "list_price", "discount_pct", "stock_price", "line_total", "gross_profit",
    "warehouse", "from_warehouse",
)
