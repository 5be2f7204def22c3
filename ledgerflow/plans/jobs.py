"""Job entry points: each takes a session and an extract folder and returns a DataFrame.

These are the functions a scheduler, notebook or test calls. Each builds
its result from the raw feeds of the folder through :class:`Warehouse`, so
it runs over the whole tables and its work grows with them.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import aging, audits, customers, demand, differences, partner_periods, reports, restatement, sketches
from ledgerflow.operators.staging import QUARANTINE_COLUMNS
from ledgerflow.operators.upsert import SEQ
from ledgerflow.plans.warehouse import PURCHASE_KINDS, SALES_KINDS, Warehouse
from ledgerflow.schemas import BRONZE
from ledgerflow.sources.feeds import feed_pattern

# -- staging and quality -------------------------------------------------------------------


def stage_document_headers(spark: SparkSession, root: str) -> DataFrame:
    """Staged document headers: codes right-trimmed, over-long rows quarantined."""
    return Warehouse(spark, root).staged("doc_headers")


def stage_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staged document lines."""
    return Warehouse(spark, root).staged("doc_lines")


def stage_partners(spark: SparkSession, root: str) -> DataFrame:
    """Staged business partners."""
    return Warehouse(spark, root).staged("partners")


def stage_item_master(spark: SparkSession, root: str) -> DataFrame:
    """Staged item master."""
    return Warehouse(spark, root).staged("item_master")


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Every row rejected by the four staging jobs, with its raw row as JSON."""
    w = Warehouse(spark, root)
    out = None
    for feed in ("doc_headers", "doc_lines", "partners", "item_master"):
        q = w.quarantined(feed).select(*QUARANTINE_COLUMNS)
        out = q if out is None else out.unionByName(q)
    return out


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Keys that would make an upsert ambiguous, per feed and run."""
    w = Warehouse(spark, root)
    out = None
    for feed, keys in audits.FEED_KEYS.items():
        v = audits.key_violations(w.staged(feed), keys, feed)
        out = v if out is None else out.unionByName(v)
    return out


def extract_changed_documents(spark: SparkSession, root: str,
                              mark: dt.datetime | None = dt.datetime(2024, 6, 1)) -> DataFrame:
    """Header rows changed at or after ``mark``, raw, stored with their lines; every row if ``mark`` is None."""
    from ledgerflow.plans import extracts
    from ledgerflow.sinks.store import default_root

    return extracts.extract_changed_documents(spark, root, default_root(spark), mark)


def extract_appended_rows(spark: SparkSession, root: str, landed_until: int = 600) -> DataFrame:
    """Three extracts by key mark: of the runs up to ``landed_until``, of those that land afterwards, and with none left."""
    from ledgerflow.plans import extracts
    from ledgerflow.sinks.store import default_root

    store_root = default_root(spark)
    taken = [extracts.extract_appended_rows(spark, root, store_root, until).select(
        "source_table", F.lit(i).alias("extract_no"), "key_before", "rows_taken", "key_after") for i, until in ((1, landed_until), (2, None), (3, None))]
    return taken[0].unionByName(taken[1]).unionByName(taken[2])


def goods_return_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current goods-return lines, which no bronze table holds: the latest run of each line."""
    lines = Warehouse(spark, root).current(("goods_return",)).lines
    return lines.select("doc_entry", "line_num", "batch_id", "item_code", "description", "quantity",
                        "stock_price", "warehouse", "line_total", "discount_pct", "list_price")


def ingest_profit_center_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The profit-centre spreadsheet with its cells cleaned, stored as a bronze table."""
    from ledgerflow.plans import publishing
    from ledgerflow.sinks.store import default_root

    return publishing.store_profit_centers(spark, root, default_root(spark))


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents with current lines but no header in any run."""
    w = Warehouse(spark, root)
    return audits.orphan_lines(w.staged("doc_headers"), w.staged("doc_lines"))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Codes of current rows that point to no row of their lookup."""
    w = Warehouse(spark, root)
    cur = w.current(None)
    refs = [
        ("doc_headers.card_code", cur.headers, "card_code", "partners"),
        ("doc_headers.series", cur.headers, "series", "doc_series"),
        ("doc_lines.item_code", cur.lines, "item_code", "items"),
        ("doc_lines.warehouse", cur.lines, "warehouse", "warehouses"),
        ("doc_lines.from_warehouse", cur.lines, "from_warehouse", "warehouses"),
        ("partners.agent_code", cur.customers, "agent_code", "agents"),
        ("partners.sales_class_code", cur.customers, "sales_class_code", "sales_classes"),
        ("item_master.group_code", cur.items, "group_code", "item_groups"),
        ("item_master.class_code", cur.items, "class_code", "item_classes"),
        ("item_master.category_code", cur.items, "category_code", "item_categories"),
        ("item_master.subcategory_code", cur.items, "subcategory_code", "item_subcategories"),
        ("item_master.subcategory2_code", cur.items, "subcategory2_code", "item_subcategories2"),
        ("item_master.supplier_code", cur.items, "supplier_code", "item_suppliers"),
    ]
    keyed = {"partners": (cur.customers, "card_code"), "doc_series": (cur.series, "series"), "items": (cur.items, "item_code"),
             "warehouses": (w.feeds.warehouses, "warehouse"), "item_groups": (cur.item_groups, "group_code")}
    targets = cur.code_lists.select(F.col("list_name").alias("_target"), "code")
    for name, (rows, key) in keyed.items():
        targets = targets.unionByName(rows.select(F.lit(name).alias("_target"), F.col(key).cast("string").alias("code")))
    return audits.dangling_references(refs, targets)


def twin_lines(spark: SparkSession, root: str) -> DataFrame:
    """Groups of current lines of one document equal in all but their line number."""
    return audits.twin_lines(Warehouse(spark, root).current(None).lines)


def stale_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Header deliveries ignored by the merges as not newer than the stored row."""
    return audits.stale_deliveries(Warehouse(spark, root).staged("doc_headers"))


def late_arrivals(spark: SparkSession, root: str, max_days: int = 7) -> DataFrame:
    """Documents first delivered more than ``max_days`` after posting."""
    return audits.late_arrivals(Warehouse(spark, root).staged("doc_headers"), max_days)


def duplicate_doc_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Document numbers used by two or more current documents of one kind."""
    return audits.duplicate_doc_numbers(Warehouse(spark, root).current(None).headers)


# -- bronze ---------------------------------------------------------------------------------


def bronze_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A bronze table after every extraction run has been merged in order."""
    return Warehouse(spark, root).bronze(table)


def _merge_job(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return bronze_table(spark, root, table)

    spec = BRONZE[table]
    job.__name__ = f"merge_{table}"
    job.__doc__ = (
        f"Bronze ``{table}`` keyed on {', '.join(spec.keys)} under the ``{spec.policy}`` policy."
    )
    return job


merge_invoices = _merge_job("invoices")
merge_invoice_lines = _merge_job("invoice_lines")
merge_credit_notes = _merge_job("credit_notes")
merge_credit_note_lines = _merge_job("credit_note_lines")
merge_customers = _merge_job("customers")
merge_items = _merge_job("items")
merge_item_groups = _merge_job("item_groups")
merge_series = _merge_job("series")
merge_transfers = _merge_job("transfers")
merge_transfer_lines = _merge_job("transfer_lines")
merge_ap_invoices = _merge_job("ap_invoices")
merge_ap_invoice_lines = _merge_job("ap_invoice_lines")
merge_agents = _merge_job("agents")
merge_sales_classes = _merge_job("sales_classes")
merge_sales_returns = _merge_job("sales_returns")
merge_ap_credits = _merge_job("ap_credits")
merge_ap_credit_lines = _merge_job("ap_credit_lines")
merge_receipts = _merge_job("receipts")
merge_receipt_lines = _merge_job("receipt_lines")
merge_item_classes = _merge_job("item_classes")
merge_item_categories = _merge_job("item_categories")
merge_item_subcategories = _merge_job("item_subcategories")
merge_item_subcategories2 = _merge_job("item_subcategories2")
merge_item_suppliers = _merge_job("item_suppliers")


# -- silver ---------------------------------------------------------------------------------


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Signed, enriched sales with twin lines collapsed."""
    return Warehouse(spark, root).silver_sales()


def silver_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Signed purchases: AP invoices, AP credits and open receipts."""
    return Warehouse(spark, root).silver_purchases()


def silver_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-to-warehouse transfers with identical lines collapsed."""
    return Warehouse(spark, root).silver_transfers()


def purchases_with_goods_returns(spark: SparkSession, root: str) -> DataFrame:
    """Silver purchases plus open, live goods returns as a negative branch, stored as a silver table."""
    from ledgerflow.plans import publishing
    from ledgerflow.sinks.store import default_root

    return publishing.store_purchases_with_goods_returns(spark, root, default_root(spark))


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Uncollapsed sales lines with their document keys."""
    return Warehouse(spark, root).sales_lines


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Uncollapsed purchase lines with their document keys."""
    return Warehouse(spark, root).purchase_lines


def transfer_lines(spark: SparkSession, root: str) -> DataFrame:
    """Uncollapsed transfer lines with their document keys."""
    return Warehouse(spark, root).transfer_lines


# -- gold -----------------------------------------------------------------------------------


def dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse dimension."""
    return Warehouse(spark, root).dim_warehouse


def dim_profit_center(spark: SparkSession, root: str) -> DataFrame:
    """Profit-centre dimension."""
    return Warehouse(spark, root).dim_profit_center


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension."""
    return Warehouse(spark, root).dim_customer


def dim_item(spark: SparkSession, root: str) -> DataFrame:
    """Item dimension."""
    return Warehouse(spark, root).dim_item


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Month calendar over all posting dates."""
    return Warehouse(spark, root).dim_date


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact at line grain."""
    return Warehouse(spark, root).fact_sales


def fact_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases fact at line grain."""
    return Warehouse(spark, root).fact_purchases


def fact_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers fact at line grain."""
    return Warehouse(spark, root).fact_transfers


def inventory_flow(spark: SparkSession, root: str) -> DataFrame:
    """Signed stock-value ledger."""
    return Warehouse(spark, root, reuse=True).inventory_flow


def monthly_inventory_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock flows per warehouse and item bucket."""
    return Warehouse(spark, root, reuse=True).monthly_flow


def flow_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock flows per warehouse and segment."""
    return Warehouse(spark, root, reuse=True).flow_by_segment


def rolling_balances(spark: SparkSession, root: str) -> DataFrame:
    """Rolling stock value per warehouse, segment and month."""
    return Warehouse(spark, root, reuse=True).rolling_balances


def opening_balances(spark: SparkSession, root: str) -> DataFrame:
    """Beginning stock value per warehouse, segment and month."""
    return Warehouse(spark, root, reuse=True).opening_balances


def inventory_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly inventory statement with balances and labels."""
    return Warehouse(spark, root, reuse=True).inventory_statement


def inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rolling balances reconciled with the ledger per warehouse and segment."""
    return Warehouse(spark, root, reuse=True).inventory_reconciliation


# -- reports --------------------------------------------------------------------------------


def outstanding_balances(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a positive balance."""
    return reports.outstanding_balances(Warehouse(spark, root).dim_customer)


def credit_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Balance as a share of the credit limit per customer."""
    return reports.credit_utilization(Warehouse(spark, root).dim_customer)


def sales_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Customers, net sales and profit by sales class."""
    return reports.sales_by_class(Warehouse(spark, root).fact_sales)


def sales_and_returns_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced, returned and net sales and return rate per item bucket."""
    return reports.sales_and_returns(Warehouse(spark, root).fact_sales)


def profitability_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Sales, cost, profit and margin per item bucket and group."""
    w = Warehouse(spark, root)
    return reports.profitability(w.fact_sales, w.dim_item)


def sales_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net sales and change."""
    w = Warehouse(spark, root, reuse=True)
    return reports.sales_trend_monthly(w.fact_sales, w.dim_date)


def sales_trend_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly net sales and change."""
    w = Warehouse(spark, root, reuse=True)
    return reports.sales_trend_yearly(w.fact_sales, w.dim_date)


def agent_performance(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, profit, share and rank per agent."""
    return reports.agent_performance(Warehouse(spark, root).fact_sales)


def sales_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per branch (series) and warehouse with shares."""
    return reports.sales_distribution(Warehouse(spark, root).fact_sales)


def item_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bought, sold and transferred quantities and values per item."""
    w = Warehouse(spark, root, reuse=True)
    return reports.item_movement(w.fact_sales, w.fact_purchases, w.fact_transfers)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, credits, net sales and purchase dates per customer."""
    w = Warehouse(spark, root)
    return reports.customer_activity(w.sales_lines, w.dim_customer)


def approx_buying_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return sketches.approx_buyers_by_month(Warehouse(spark, root).fact_sales)


def approx_line_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate line net-sales quantiles per item bucket."""
    return sketches.approx_value_quantiles(Warehouse(spark, root).fact_sales)


def frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Items on a large share of sales lines."""
    return sketches.frequent_items(Warehouse(spark, root).fact_sales)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily net sales, cost and profit per item bucket, from current documents."""
    from ledgerflow.streaming.daily_sales import daily_sales as per_day

    return per_day(Warehouse(spark, root).sales_lines)


def restated_sales(spark: SparkSession, root: str, close_day: int = 7) -> DataFrame:
    """Monthly net sales as reported at month close, and how far they have moved since."""
    w = Warehouse(spark, root, reuse=True)
    trend = reports.sales_trend_monthly(w.fact_sales, w.dim_date)
    return restatement.restated_sales(w.staged("doc_headers"), w.staged("doc_lines"), w.all_kinds.customers,
                                      w.fact_sales, trend, close_day)


def items_bought_together(spark: SparkSession, root: str, least: int = 3) -> DataFrame:
    """Pairs of items that at least ``least`` invoices both contain."""
    return customers.items_bought_together(Warehouse(spark, root).fact_sales, least)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers in five segments by how recently, how often and how much they buy."""
    return customers.customer_segments(Warehouse(spark, root).sales_lines)


def partner_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a partner kept its type, agent, class and credit limit."""
    return partner_periods.partner_history(Warehouse(spark, root).staged("partners"))


def agent_sales_at_posting(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of the agents who served the customers when the documents were posted."""
    w = Warehouse(spark, root)
    return partner_periods.agent_sales_at_posting(
        w.sales_lines, partner_periods.partner_history(w.staged("partners")), w.current(SALES_KINDS).lists["agents"])


def receivables_aging(spark: SparkSession, root: str, as_of: dt.date = aging.AS_OF) -> DataFrame:
    """Customers' open balances by the age of the invoices they stem from."""
    cur = Warehouse(spark, root).current(("invoice",))
    return aging.receivables_aging(cur.customers, cur.headers, as_of)


def stock_aging(spark: SparkSession, root: str, as_of: dt.date = aging.AS_OF) -> DataFrame:
    """Stock on hand per item and warehouse by how long it has been there."""
    w = Warehouse(spark, root)
    return aging.stock_aging(aging.stock_movements(w.sales_lines, w.purchase_lines, w.transfer_lines), as_of)


def purchase_price_variance(spark: SparkSession, root: str) -> DataFrame:
    """What each supplier's price changes against the year before cost, per item."""
    w = Warehouse(spark, root)
    return differences.price_variance(w.purchase_lines, w.current(PURCHASE_KINDS).headers)


def reconcile_reported_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and amounts that each exclusion rule keeps out of sales and purchases."""
    return differences.reconcile_reported_amounts(Warehouse(spark, root).current((*SALES_KINDS, *PURCHASE_KINDS)))


def forecast_demand(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Quantity that each item is expected to sell per warehouse in the coming months."""
    return demand.forecast_demand(Warehouse(spark, root).sales_lines, months)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "SEQ")]


# -- loads, refresh, streams and setup -------------------------------------------------------
# These write tables. Called with (spark, extract_folder) they use a fresh
# warehouse folder in the session's shared storage (spark.checkpoint.dir, or
# the SQL warehouse directory), and return their summary.


def nightly_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage and merge every run into the 24 bronze tables; one summary row per table."""
    from ledgerflow.plans import loads
    from ledgerflow.sinks.store import default_root

    return loads.nightly_bronze_load(spark, root, default_root(spark))


def load_late_runs(spark: SparkSession, root: str, late_every: int = 7) -> DataFrame:
    """Load all runs but every ``late_every``-th, then those; what each late run did to each table."""
    from ledgerflow.plans import loads
    from ledgerflow.sinks.store import TableStore, default_root

    store_root = default_root(spark)
    tables = [spec.name for spec in BRONZE.values() if SEQ in spec.columns]
    loads.nightly_bronze_load(spark, root, store_root, tables=tables, landed=f"{SEQ} % {late_every} <> 0")
    loads.nightly_bronze_load(spark, root, store_root, tables=tables)
    versions = TableStore(spark, store_root).versions()
    late = [(name, run, *n) for name in tables for run, n in (versions[f"bronze.{name}"]["run_counts"] or {}).items() if run % late_every == 0]
    return spark.createDataFrame(late, "table_name string, batch_id bigint, inserted bigint, changed bigint, ignored bigint")


def bronze_load_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each run changed in each bronze table, as a nightly load logs them."""
    from ledgerflow.plans import loads
    from ledgerflow.sinks.control import Control
    from ledgerflow.sinks.store import TableStore, default_root

    store_root = default_root(spark)
    loads.nightly_bronze_load(spark, root, store_root)
    merges = Control(TableStore(spark, store_root)).run_log().filter("startswith(name, 'merge_') AND status = 'success'")
    return merges.select("table_name", "batch_id", F.col("row_count").alias("affected_rows"))


def extract_from_checkpoints(spark: SparkSession, root: str, loaded_until: int = 600) -> DataFrame:
    """Load the document headers up to a run, then extract what changed since their marks."""
    from ledgerflow.plans import extracts, loads
    from ledgerflow.sinks.store import default_root

    store_root = default_root(spark)
    headers = [spec.name for spec in BRONZE.values() if spec.kind and spec.is_header]
    loads.nightly_bronze_load(spark, root, store_root, until_batch=loaded_until, tables=headers)
    return extracts.extract_from_checkpoints(spark, root, store_root)


def refresh_changed_months(spark: SparkSession, root: str, built_until: int = 600) -> DataFrame:
    """Store the facts as of a run, then bring them up to date by replacing changed months."""
    from ledgerflow.plans import fact_months
    from ledgerflow.sinks.store import default_root

    store_root = default_root(spark)
    fact_months.refresh_changed_months(spark, root, store_root, until_batch=built_until)
    return fact_months.refresh_changed_months(spark, root, store_root)


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the nine dashboard reports from one state of bronze."""
    from ledgerflow.plans import publishing
    from ledgerflow.sinks.store import default_root

    return publishing.publish_reports(spark, root, default_root(spark))


def run_quality_audits(spark: SparkSession, root: str) -> DataFrame:
    """Run the seven data-quality audits, store their findings and count them."""
    from ledgerflow.plans import publishing
    from ledgerflow.sinks.store import default_root

    run = (orphan_lines, dangling_references, twin_lines, stale_deliveries, late_arrivals, duplicate_doc_numbers,
           inventory_reconciliation)
    return publishing.store_findings(spark, {audit.__name__: partial(audit, spark, root) for audit in run}, default_root(spark))


def advance_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """The checkpoint table after a nightly load: one mark per merged table."""
    from ledgerflow.plans import loads
    from ledgerflow.sinks.control import Control
    from ledgerflow.sinks.store import TableStore, default_root

    store_root = default_root(spark)
    loads.nightly_bronze_load(spark, root, store_root)
    return Control(TableStore(spark, store_root)).checkpoints()


def resume_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """A load stopped halfway through the runs, then restarted from its checkpoints."""
    from ledgerflow.plans import loads
    from ledgerflow.sinks.store import default_root

    store_root = default_root(spark)
    feeds = Warehouse(spark, root).feeds
    lo, hi = feeds.doc_headers.agg(F.min(SEQ), F.max(SEQ)).first()
    middle = (lo + hi) // 2 if lo is not None else None
    # first attempt: catch up to the middle run, and stop after the sales tables
    loads.nightly_bronze_load(spark, root, store_root, until_batch=middle,
                              stop_after=lambda t: t == "credit_note_lines")
    return loads.nightly_bronze_load(spark, root, store_root)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load bronze, then rebuild every silver and gold table as one refresh."""
    from ledgerflow.plans import loads
    from ledgerflow.sinks.store import default_root

    store_root = default_root(spark)
    loads.nightly_bronze_load(spark, root, store_root)
    return loads.refresh_warehouse(spark, root, store_root)


def stream_document_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Current headers of every kind, kept by a stream over the header runs."""
    from ledgerflow.sinks.store import default_root
    from ledgerflow.streaming import upserts

    return upserts.stream_document_upserts(spark, feed_pattern(root, "doc_headers"),
                                           default_root(spark))


def stream_line_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Current lines of every kind, kept by a stream over the line runs."""
    from ledgerflow.sinks.store import default_root
    from ledgerflow.streaming import upserts

    return upserts.stream_line_upserts(spark, feed_pattern(root, "doc_lines"),
                                       default_root(spark))


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily net sales, cost and profit per bucket, revised by a stream as runs land."""
    from ledgerflow.sinks.store import default_root
    from ledgerflow.streaming import daily_sales

    return daily_sales.stream_daily_sales(spark, root, default_root(spark))


def create_warehouse_layers(spark: SparkSession, root: str) -> DataFrame:
    """Create the layer namespaces and every registry table, idempotently."""
    from ledgerflow.plans.layers import create_layers
    from ledgerflow.sinks.store import default_root

    return create_layers(spark, default_root(spark))


def record_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Write the source-to-target lineage of every table to the control lineage table."""
    from ledgerflow.sinks.control import Control, lineage_edges
    from ledgerflow.sinks.store import TableStore, default_root

    return Control(TableStore(spark, default_root(spark))).record_lineage(lineage_edges())


def extract_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land every source table of the extract folder, partitioned by run, and count it."""
    from ledgerflow.schemas import FEED_SCHEMAS
    from ledgerflow.sinks.store import default_root
    from ledgerflow.sources.extract import extract_files, land

    landing = f"{default_root(spark)}/landing"
    out = None
    for feed in FEED_SCHEMAS:
        path = land(extract_files(spark, f"{root.rstrip('/')}/{feed}.parquet", feed),
                    landing, feed)
        counted = spark.read.parquet(path).groupBy().count().select(
            F.lit(feed).alias("table_name"), F.col("count").alias("row_count"))
        out = counted if out is None else out.unionByName(counted)
    return out
