"""Silver transforms: signed, enriched sales, purchase and transfer lines.

Each transform reads the current bronze state and has two shapes:

* ``collapse=True`` reproduces the warehouse's silver tables: lines that
  agree on every output column except the summed amount become one row
  ("twin lines" merge), and identical rows count once.
* ``collapse=False`` keeps one row per line with its document keys. Gold reads
  this form, since collapsing loses quantities and cost.

Both document kinds of a transform flow through one join pipeline, signed by
kind, instead of one pipeline per kind stacked with a union: one shuffle per
join serves every kind. Items are widened with their lookups, and customers
with theirs, before they meet the lines, so each big join happens once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import rules as R
from ledgerflow.functions.expressions import parse_columns
from ledgerflow.operators.current import Current
from ledgerflow.rules import DEFAULT_RULES, Rules

SALES_COLUMNS = parse_columns(
    "tr_type string, doc_num string, doc_label string, item_bucket string, group_name string, "
    "group_code string, doc_date date, card_code string, doc_type string, card_name string, "
    "customer_balance decimal(18,2), item_code string, description string, "
    "doc_total decimal(18,2), line_total decimal(18,2), net_sales decimal(18,2), "
    "gross_profit decimal(18,2), gp_percent decimal(18,6), item_cost decimal(18,6), "
    "sale_price decimal(18,6), quantity decimal(18,6), sales_at_cost decimal(18,6), "
    "agent_code string, agent string, sales_class_code string, sales_class string, "
    "warehouse string, series int, series_name string, card_type string, item_class string, "
    "item_category string, item_subcategory string, item_subcategory2 string, "
    "item_supplier string"
)
DOC_KEYS = parse_columns("doc_kind string, doc_entry bigint, line_num int")
PURCHASE_COLUMNS = parse_columns(
    "doc_num string, item_bucket string, item_code string, description string, "
    "warehouse string, doc_date date, quantity decimal(18,6), discount_pct decimal(18,6), "
    "item_cost decimal(18,6), line_total decimal(18,2), series int, series_name string, "
    "gross_amount decimal(18,2), net_amount decimal(18,2)"
)
TRANSFER_COLUMNS = parse_columns(
    "doc_num string, item_bucket string, item_code string, description string, "
    "to_warehouse string, from_warehouse string, doc_date date, quantity decimal(18,6), "
    "item_cost decimal(18,6)"
)

ATTRIBUTES = (
    ("item_class", "item_classes", "class_code"),
    ("item_category", "item_categories", "category_code"),
    ("item_subcategory", "item_subcategories", "subcategory_code"),
    ("item_subcategory2", "item_subcategories2", "subcategory2_code"),
    ("item_supplier", "item_suppliers", "supplier_code"),
)


def items_wide(cur: Current) -> DataFrame:
    """Items with their matched group (code and name) and five attribute names.

    Lookups are joined without hints; they are small and fixed in size, so
    the planner's size check broadcasts them, and a large item master is
    shuffle-joined instead.
    """
    df = cur.items.join(
        cur.item_groups.selectExpr("group_code AS g_code", "group_name AS g_name"),
        F.expr("group_code = g_code"), "left")
    for out, lst, code_col in ATTRIBUTES:
        lk = cur.lists[lst].selectExpr(f"code AS _{out}_code", f"name AS {out}")
        df = df.join(lk, F.expr(f"{code_col} = _{out}_code"), "left")
    return df.selectExpr("item_code AS i_item_code", "item_name", "g_code", "g_name",
                         *[out for out, _, _ in ATTRIBUTES])


def item_group_names(cur: Current) -> DataFrame:
    """Items with their group's name only, for transforms that need no more of them."""
    groups = cur.item_groups.selectExpr("group_code AS g_code", "group_name AS g_name")
    return cur.items.selectExpr("item_code AS i_item_code", "group_code").join(
        groups, F.expr("group_code = g_code"), "left").select("i_item_code", "g_name")


def customers_wide(cur: Current) -> DataFrame:
    """Customers with their matched agent and sales class (code and name)."""
    agents = cur.lists["agents"].selectExpr("code AS a_code", "name AS a_name")
    classes = cur.lists["sales_classes"].selectExpr("code AS s_code", "name AS s_name")
    return (
        cur.customers.join(agents, F.expr("agent_code = a_code"), "left")
        .join(classes, F.expr("sales_class_code = s_code"), "left")
        .selectExpr(
            "card_code AS c_card_code", "card_name AS c_card_name",
            "card_type AS c_card_type", "balance AS c_balance",
            "credit_limit AS c_credit_limit", "a_code", "a_name", "s_code", "s_name",
        )
    )


def _series(cur: Current) -> DataFrame:
    return cur.series.selectExpr("series AS n_series", "series_name AS n_series_name")


LINE_FIELDS = (
    "line_num", "item_code", "description", "quantity", "price", "list_price",
    "discount_pct", "stock_price", "line_total", "gross_profit", "warehouse", "from_warehouse",
)


def _lines(cur: Current, kinds: list[str]) -> DataFrame:
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    return cur.lines.filter(f"doc_kind IN ({kind_list})").selectExpr(
        "doc_kind AS l_kind", "doc_entry AS l_entry", *[f"{c} AS l_{c}" for c in LINE_FIELDS])


def _join_master(df: DataFrame, master: DataFrame, on: str, how: str) -> DataFrame:
    """Join documents or lines to a master table, on a key that a large share of them may have in common.

    Adaptive execution splits such a key over many tasks, but only where both
    sides were shuffled for the join. The rebalanced master no longer has the
    partitioning of its own merge, which would otherwise take that place.
    """
    return df.join(master.hint("rebalance"), F.expr(on), how)


def _doc_join(h: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    return h.join(lines, F.expr("doc_kind = l_kind AND doc_entry = l_entry"), how)


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


def _neg(cond: str, expr: str) -> str:
    return f"CASE WHEN {cond} THEN -({expr}) ELSE {expr} END"


def _bucket_sql(col: str, rules: Rules) -> str:
    return (f"CASE WHEN {col} IN ({_sql_list(rules.bucket_groups)}) THEN {col} "
            f"ELSE '{R.OTHER_BUCKET}' END")


def _lit(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


SALES_KINDS = ("invoice", "credit_note")


def reported_sales_documents(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live invoices and credit notes with a document number that is not excluded."""
    number = "try_cast(doc_num AS BIGINT)"
    return headers.filter(
        f"doc_kind IN ({_sql_list(SALES_KINDS)}) AND canceled = '{R.LIVE}' AND doc_num IS NOT NULL "
        f"AND ({number} IS NULL OR {number} NOT IN ({_sql_list(rules.excluded_doc_nums)}))")


def sales(cur: Current, rules: Rules = DEFAULT_RULES, collapse: bool = True) -> DataFrame:
    """Signed, enriched sales lines from live invoices (+) and credit notes (−).

    Keeps headers with ``canceled = 'N'``, a known customer and a non-null
    document number that is not excluded. A document without lines yields one
    row with null line values. Credits negate every amount but the document
    total, after gross-profit percent and cost are computed.
    """
    h = reported_sales_documents(cur.headers, rules)
    h = _join_master(h, customers_wide(cur), "card_code = c_card_code", "inner")
    h = h.join(_series(cur), F.expr("series = n_series"), "left")
    df = _doc_join(h, _lines(cur, list(SALES_KINDS)), "left")
    df = _join_master(df, items_wide(cur), "l_item_code = i_item_code", "left")

    base = {
        "doc_kind": "doc_kind", "doc_entry": "doc_entry", "line_num": "l_line_num",
        "doc_num": "doc_num", "g_code": "g_code", "g_name": "g_name", "doc_date": "doc_date",
        "card_code": "card_code", "card_name": "card_name", "doc_total": "doc_total",
        "balance": "c_balance", "item_code": "l_item_code", "description": "l_description",
        "line_total": "l_line_total", "gross_profit": "l_gross_profit",
        "item_cost": "l_stock_price", "sale_price": "l_price", "quantity": "l_quantity",
        "a_code": "a_code", "a_name": "a_name", "s_code": "s_code", "s_name": "s_name",
        "series": "n_series", "series_name": "n_series_name", "card_type": "c_card_type",
        "warehouse": "l_warehouse", "doc_type": "doc_type",
        **{out: out for out, _, _ in ATTRIBUTES},
    }
    df = df.selectExpr(*[f"{e} AS {n}" for n, e in base.items()])
    if collapse:
        group = [n for n in base if n not in ("doc_entry", "line_num", "line_total")]
        group.append("line_total")
        # by document, not by item as joined: a frequent item would meet in one task. The
        # output keeps these columns as they are, so its distinct needs no further shuffle
        df = df.repartition("doc_num", "doc_date", "card_code", "warehouse").groupBy(*group).agg(F.sum("line_total").alias("net_sales"))
    else:
        df = df.withColumn("net_sales", F.col("line_total"))

    credit = "doc_kind = 'credit_note'"
    gp = ("CASE WHEN net_sales = 0 THEN 0 "
          "ELSE round(gross_profit * 100 / net_sales, 6) END")
    cost = "CAST(item_cost * quantity AS DECIMAL(18,6))"
    blank, branch = _lit(rules.blank), _lit(rules.branch)
    out = {
        "tr_type": f"CASE WHEN {credit} THEN {_lit(R.CREDIT_LABEL)} "
                   f"ELSE {_lit(R.INVOICE_LABEL)} END",
        "doc_num": "doc_num",
        "doc_label": f"CASE WHEN {credit} THEN concat_ws('', {_lit(R.CREDIT_PREFIX)}, doc_num) "
                     f"ELSE concat_ws('', {_lit(R.INVOICE_PREFIX)}, doc_num) END",
        "item_bucket": _bucket_sql("g_name", rules),
        "group_name": f"coalesce(g_name, {blank})",
        "group_code": f"coalesce(CAST(g_code AS STRING), {_lit(R.NO_GROUP_CODE)})",
        "doc_date": "doc_date",
        "card_code": "card_code",
        "doc_type": "doc_type",
        "card_name": "card_name",
        "customer_balance": _neg(credit, "balance"),
        "item_code": f"coalesce(item_code, {blank})",
        "description": f"coalesce(description, {blank})",
        "doc_total": "doc_total",
        "line_total": _neg(credit, "line_total"),
        "net_sales": _neg(credit, "net_sales"),
        "gross_profit": _neg(credit, "gross_profit"),
        "gp_percent": _neg(credit, gp),
        "item_cost": _neg(credit, "item_cost"),
        "sale_price": _neg(credit, "sale_price"),
        "quantity": _neg(credit, "quantity"),
        "sales_at_cost": _neg(credit, cost),
        "agent_code": f"coalesce(a_code, {blank})",
        "agent": f"coalesce(a_name, {branch})",
        "sales_class_code": f"coalesce(s_code, {blank})",
        "sales_class": f"coalesce(s_name, {branch})",
        "warehouse": "warehouse",
        "series": "series",
        "series_name": "series_name",
        "card_type": "card_type",
        **{o: f"coalesce({o}, {blank})" for o, _, _ in ATTRIBUTES},
    }
    types = dict(DOC_KEYS + SALES_COLUMNS)
    cols = [f"CAST({e} AS {types[n]}) AS {n}" for n, e in out.items()]
    if collapse:
        return df.selectExpr(*cols).distinct()
    keys = [f"CAST({n} AS {t}) AS {n}" for n, t in DOC_KEYS]
    return df.selectExpr(*keys, *cols)


PURCHASE_KINDS = {
    # kind: (sign, open documents only)
    "ap_invoice": (1, False),
    "ap_credit": (-1, False),
    "receipt": (1, True),
}
GOODS_RETURN = {"goods_return": (-1, True)}


def purchases(cur: Current, rules: Rules = DEFAULT_RULES, collapse: bool = True,
              goods_returns: bool = False) -> DataFrame:
    """Signed purchase lines: live AP invoices (+), AP credits (−) and open receipts (+).

    With ``goods_returns=True`` open, live goods returns are added as a fourth,
    negative branch. Documents of a head-office or unknown series, lines
    without an item code (or with the text ``NULL``) and lineless documents
    give nothing. Net amounts round the discounted unit price to cents first.
    All kinds share one join pipeline; grouping keeps the kind, so equal rows
    of different kinds both survive.
    """
    branches = dict(PURCHASE_KINDS, **(GOODS_RETURN if goods_returns else {}))
    kinds = list(branches)
    open_kinds = [k for k, (_, o) in branches.items() if o]
    negative = [k for k, (s, _) in branches.items() if s < 0]
    h = cur.headers.filter(
        f"doc_kind IN ({_sql_list(kinds)}) AND canceled = '{R.LIVE}' "
        f"AND (doc_kind NOT IN ({_sql_list(open_kinds)}) OR doc_status = '{R.OPEN}')"
    )
    series = _series(cur).filter(
        f"n_series_name IS NOT NULL AND n_series_name NOT IN ({_sql_list(rules.excluded_series)})")
    h = h.join(series, F.expr("series = n_series"), "inner")
    lines = _lines(cur, kinds).filter(
        f"l_item_code IS NOT NULL AND l_item_code <> {_lit(R.NULL_ITEM_TEXT)}")
    df = _doc_join(h, lines, "inner")
    df = _join_master(df, item_group_names(cur), "l_item_code = i_item_code", "left")
    df = df.selectExpr(
        "doc_kind", "doc_entry", "l_line_num AS line_num", "doc_num",
        f"{_bucket_sql('g_name', rules)} AS item_bucket",
        "l_item_code AS item_code", "l_description AS description",
        "l_warehouse AS warehouse", "doc_date", "l_quantity AS quantity",
        "l_discount_pct AS discount_pct", "l_list_price AS item_cost",
        "l_line_total AS line_total", "series", "n_series_name AS series_name",
        "round(l_list_price * l_quantity, 2) AS gross_amount",
        # casts keep every product within 38 digits, so nothing is rounded but to cents
        "round(CAST(round(l_list_price * CAST(1 - l_discount_pct / 100 AS DECIMAL(18,8)), 2) "
        "AS DECIMAL(18,2)) * l_quantity, 2) AS net_amount",
    )
    if collapse:
        group = [c for c in df.columns if c not in ("doc_entry", "line_num", "net_amount")]
        df = df.repartition(*group).groupBy(*group).agg(F.sum("net_amount").alias("net_amount"))
    neg = f"doc_kind IN ({_sql_list(negative)})" if negative else "false"
    signed = ("quantity", "discount_pct", "item_cost", "line_total", "gross_amount",
              "net_amount")
    spec = PURCHASE_COLUMNS if collapse else DOC_KEYS + PURCHASE_COLUMNS
    return df.selectExpr(*[
        f"CAST({_neg(neg, c) if c in signed else c} AS {t}) AS {c}" for c, t in spec])


def transfers(cur: Current, rules: Rules = DEFAULT_RULES, collapse: bool = True) -> DataFrame:
    """Warehouse-to-warehouse moves: one row per transfer line, no filters, no defaults.

    Both warehouses come from the line. With ``collapse=True`` identical rows
    count once, so twin lines give one row and their quantities are not added.
    """
    h = cur.headers.filter("doc_kind = 'transfer'")
    df = _doc_join(h, _lines(cur, ["transfer"]), "inner")
    df = _join_master(df, item_group_names(cur), "l_item_code = i_item_code", "left")
    exprs = {
        "doc_kind": "doc_kind", "doc_entry": "doc_entry", "line_num": "l_line_num",
        "doc_num": "doc_num", "item_bucket": _bucket_sql("g_name", rules),
        "item_code": "l_item_code", "description": "l_description",
        "to_warehouse": "l_warehouse", "from_warehouse": "l_from_warehouse",
        "doc_date": "doc_date", "quantity": "l_quantity", "item_cost": "l_stock_price",
    }
    spec = TRANSFER_COLUMNS if collapse else DOC_KEYS + TRANSFER_COLUMNS
    df = df.selectExpr(*[f"CAST({exprs[c]} AS {t}) AS {c}" for c, t in spec])
    return df.repartition(*df.columns).distinct() if collapse else df


def _transfers_sql(collapse: bool) -> str:
    from ledgerflow.operators.current import BRONZE_TABLE_SQL

    keys = "" if collapse else "'transfer' AS doc_kind, h.doc_entry, l.line_num, "
    return (
        f"WITH h AS ({BRONZE_TABLE_SQL['transfers']}), l AS ({BRONZE_TABLE_SQL['transfer_lines']}), "
        f"i AS ({BRONZE_TABLE_SQL['items']}), g AS ({BRONZE_TABLE_SQL['item_groups']}) "
        f"SELECT {'DISTINCT' if collapse else ''} {keys}h.doc_num, "
        "CASE WHEN g.group_name IN ('IA', 'OMNI') THEN g.group_name ELSE 'Others' END "
        "AS item_bucket, l.item_code, l.description, l.warehouse AS to_warehouse, "
        "l.from_warehouse, h.doc_date, l.quantity, l.stock_price AS item_cost "
        "FROM h JOIN l ON h.doc_entry = l.doc_entry "
        "LEFT JOIN i ON l.item_code = i.item_code LEFT JOIN g ON i.group_code = g.group_code"
    )


# Cross-check SQL (DuckDB) of the collapsed and per-line transfer tables.
TRANSFERS_SQL = _transfers_sql(True)
TRANSFER_LINES_SQL = _transfers_sql(False)


def _purchases_sql(collapse: bool) -> str:
    from ledgerflow.operators.current import BRONZE_TABLE_SQL

    def branch(kind: str, header: str, lines: str, sign: int, open_only: bool) -> str:
        s = "-" if sign < 0 else ""
        net = ("round(round(l.list_price * (1 - l.discount_pct * 0.01), 2) * l.quantity, 2)")
        cols = (f"h.doc_num, CASE WHEN g.group_name IN ('IA', 'OMNI') THEN g.group_name "
                "ELSE 'Others' END AS item_bucket, l.item_code, l.description, l.warehouse, "
                f"h.doc_date, {s}l.quantity AS quantity, {s}l.discount_pct AS discount_pct, "
                f"{s}l.list_price AS item_cost, {s}l.line_total AS line_total, h.series, "
                f"n.series_name, {s}round(l.list_price * l.quantity, 2) AS gross_amount")
        where = ("h.canceled = 'N' AND n.series_name <> 'HO' AND l.item_code <> 'NULL'"
                 + (" AND h.doc_status = 'O'" if open_only else ""))
        frm = (f"FROM ({BRONZE_TABLE_SQL[header]}) h JOIN ({BRONZE_TABLE_SQL[lines]}) l "
               "ON h.doc_entry = l.doc_entry "
               f"LEFT JOIN ({BRONZE_TABLE_SQL['items']}) i ON l.item_code = i.item_code "
               f"LEFT JOIN ({BRONZE_TABLE_SQL['item_groups']}) g ON i.group_code = g.group_code "
               f"JOIN ({BRONZE_TABLE_SQL['series']}) n ON h.series = n.series WHERE {where}")
        if collapse:
            return (f"SELECT {cols}, {s}sum({net}) AS net_amount {frm} GROUP BY ALL")
        return f"SELECT '{kind}' AS doc_kind, h.doc_entry, l.line_num, {cols}, {s}{net} AS net_amount {frm}"

    return " UNION ALL ".join([
        branch("ap_invoice", "ap_invoices", "ap_invoice_lines", 1, False),
        branch("ap_credit", "ap_credits", "ap_credit_lines", -1, False),
        branch("receipt", "receipts", "receipt_lines", 1, True),
    ])


# Cross-check SQL (DuckDB) of the collapsed and per-line purchase tables.
PURCHASES_SQL = _purchases_sql(True)
PURCHASE_LINES_SQL = _purchases_sql(False)


def _sales_sql(collapse: bool) -> str:
    from ledgerflow.operators.current import BRONZE_TABLE_SQL as B

    excluded = _sql_list(DEFAULT_RULES.excluded_doc_nums)
    hdr = "doc_entry, doc_num, doc_date, card_code, card_name, doc_total, canceled, doc_type, series"
    ln = "doc_entry, line_num, item_code, description, quantity, stock_price, warehouse, " \
         "line_total, gross_profit, price"
    lists = {"ic": "item_classes", "cat": "item_categories", "sub1": "item_subcategories",
             "sub2": "item_subcategories2", "sup": "item_suppliers"}
    codes = {"ic": "class_code", "cat": "category_code", "sub1": "subcategory_code",
             "sub2": "subcategory2_code", "sup": "supplier_code"}
    ctes = [
        f"h AS (SELECT 'invoice' AS doc_kind, {hdr} FROM ({B['invoices']}) x UNION ALL "
        f"SELECT 'credit_note', {hdr} FROM ({B['credit_notes']}) y)",
        f"l AS (SELECT 'invoice' AS doc_kind, {ln} FROM ({B['invoice_lines']}) x UNION ALL "
        f"SELECT 'credit_note', {ln} FROM ({B['credit_note_lines']}) y)",
        f"c AS ({B['customers']})", f"i AS ({B['items']})", f"g AS ({B['item_groups']})",
        f"n AS ({B['series']})", f"ag AS ({B['agents']})", f"sc AS ({B['sales_classes']})",
        *[f"{a} AS ({B[t]})" for a, t in lists.items()],
    ]
    base = (
        "SELECT h.doc_kind, h.doc_entry, l.line_num, h.doc_num, g.group_code AS g_code, "
        "g.group_name AS g_name, h.doc_date, h.card_code, h.card_name, h.doc_total, "
        "c.balance, l.item_code, l.description, l.line_total, l.gross_profit, "
        "l.stock_price AS item_cost, l.price AS sale_price, l.quantity, ag.code AS a_code, "
        "ag.name AS a_name, sc.code AS s_code, sc.name AS s_name, n.series, n.series_name, "
        "c.card_type, l.warehouse, h.doc_type, "
        + ", ".join(f"{a}.name AS {a}_name" for a in lists)
        + " FROM h JOIN c ON h.card_code = c.card_code LEFT JOIN n ON h.series = n.series "
        "LEFT JOIN l ON h.doc_kind = l.doc_kind AND h.doc_entry = l.doc_entry "
        "LEFT JOIN i ON l.item_code = i.item_code LEFT JOIN g ON i.group_code = g.group_code "
        "LEFT JOIN ag ON c.agent_code = ag.code LEFT JOIN sc ON c.sales_class_code = sc.code "
        + " ".join(f"LEFT JOIN {a} ON i.{codes[a]} = {a}.code" for a in lists)
        + " WHERE h.canceled = 'N' AND h.doc_num IS NOT NULL AND "
        f"(TRY_CAST(h.doc_num AS BIGINT) IS NULL OR TRY_CAST(h.doc_num AS BIGINT) NOT IN ({excluded}))"
    )
    if collapse:
        group = ("doc_kind, doc_num, g_code, g_name, doc_date, card_code, card_name, doc_total, "
                 "balance, item_code, description, line_total, gross_profit, item_cost, "
                 "sale_price, quantity, a_code, a_name, s_code, s_name, series, series_name, "
                 "card_type, warehouse, doc_type, " + ", ".join(f"{a}_name" for a in lists))
        src = f"SELECT {group}, sum(line_total) AS net_sales FROM b GROUP BY {group}"
    else:
        src = "SELECT *, line_total AS net_sales FROM b"

    def neg(x: str) -> str:
        return f"CASE WHEN doc_kind = 'credit_note' THEN -({x}) ELSE {x} END"

    # gross-profit percent in scaled integers (cents, 6 decimals), half away from zero
    a = "(CAST(gross_profit * 100 AS HUGEINT) * 100000000)"
    d = "CAST(net_sales * 100 AS HUGEINT)"
    gp = (f"CASE WHEN net_sales = 0 THEN 0 ELSE CAST(sign({a}) * sign({d}) * "
          f"((2 * abs({a}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * 0.000001 END")
    out = (
        ("doc_kind, doc_entry, line_num, " if not collapse else "")
        + "CASE WHEN doc_kind = 'credit_note' THEN 'Credit' ELSE 'Invoice' END AS tr_type, "
        "doc_num, CASE WHEN doc_kind = 'credit_note' THEN 'CN ' ELSE 'IN ' END || doc_num "
        "AS doc_label, CASE WHEN g_name IN ('IA', 'OMNI') THEN g_name ELSE 'Others' END "
        "AS item_bucket, coalesce(g_name, '<BLANK>') AS group_name, "
        "coalesce(CAST(g_code AS VARCHAR), '0') AS group_code, doc_date, card_code, doc_type, "
        f"card_name, {neg('balance')} AS customer_balance, coalesce(item_code, '<BLANK>') AS "
        "item_code, coalesce(description, '<BLANK>') AS description, doc_total, "
        f"{neg('line_total')} AS line_total, {neg('net_sales')} AS net_sales, "
        f"{neg('gross_profit')} AS gross_profit, {neg(gp)} AS gp_percent, "
        f"{neg('item_cost')} AS item_cost, {neg('sale_price')} AS sale_price, "
        f"{neg('quantity')} AS quantity, "
        f"{neg('CAST(item_cost * quantity AS DECIMAL(18,6))')} AS sales_at_cost, "
        "coalesce(a_code, '<BLANK>') AS agent_code, coalesce(a_name, 'Branch') AS agent, "
        "coalesce(s_code, '<BLANK>') AS sales_class_code, coalesce(s_name, 'Branch') AS "
        "sales_class, warehouse, series, series_name, card_type, "
        + ", ".join(f"coalesce({a}_name, '<BLANK>') AS {o}" for a, o in zip(
            lists, ("item_class", "item_category", "item_subcategory", "item_subcategory2",
                    "item_supplier")))
    )
    return (f"WITH {', '.join(ctes)}, b AS ({base}) "
            f"SELECT {'DISTINCT ' if collapse else ''}{out} FROM ({src}) s")


# Cross-check SQL (DuckDB) of the collapsed and per-line sales tables.
SALES_SQL = _sales_sql(True)
SALES_LINES_SQL = _sales_sql(False)
