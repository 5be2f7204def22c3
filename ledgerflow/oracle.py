"""Cross-check SQL of job results, collected from beside each job's code."""

from ledgerflow.operators.aging import RECEIVABLES_AGING_SQL, STOCK_AGING_SQL
from ledgerflow.operators.audits import LATE_ARRIVALS_SQL
from ledgerflow.operators.current import BRONZE_TABLE_SQL
from ledgerflow.operators.differences import REPORTED_AMOUNTS_SQL
from ledgerflow.operators.gold import DIM_PROFIT_CENTER_SQL, DIM_WAREHOUSE_SQL
from ledgerflow.operators.partner_periods import AGENT_SALES_AT_POSTING_SQL, PARTNER_HISTORY_SQL
from ledgerflow.operators.silver import (
    PURCHASE_LINES_SQL,
    PURCHASES_SQL,
    SALES_LINES_SQL,
    SALES_SQL,
    TRANSFER_LINES_SQL,
    TRANSFERS_SQL,
)
from ledgerflow.operators.staging import STAGED_ITEM_MASTER_SQL, STAGED_PARTNERS_SQL
from ledgerflow.sources.sheets import PROFIT_CENTER_SHEET_SQL

ORACLE_SQL: dict[str, str] = {
    **{f"merge_{name}": sql for name, sql in BRONZE_TABLE_SQL.items()},
    "silver_sales": SALES_SQL,
    "sales_lines": SALES_LINES_SQL,
    "silver_transfers": TRANSFERS_SQL,
    "transfer_lines": TRANSFER_LINES_SQL,
    "silver_purchases": PURCHASES_SQL,
    "purchase_lines": PURCHASE_LINES_SQL,
    "ingest_profit_center_sheet": PROFIT_CENTER_SHEET_SQL,
    "dim_warehouse": DIM_WAREHOUSE_SQL,
    "dim_profit_center": DIM_PROFIT_CENTER_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "stage_partners": STAGED_PARTNERS_SQL,
    "stage_item_master": STAGED_ITEM_MASTER_SQL,
    "partner_history": PARTNER_HISTORY_SQL,
    "agent_sales_at_posting": AGENT_SALES_AT_POSTING_SQL,
    "receivables_aging": RECEIVABLES_AGING_SQL,
    "stock_aging": STOCK_AGING_SQL,
    "reconcile_reported_amounts": REPORTED_AMOUNTS_SQL,
}
