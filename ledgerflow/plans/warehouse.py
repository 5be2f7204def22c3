"""The warehouse as one lazily built graph of DataFrames over an extract folder.

:class:`Warehouse` derives every layer from the raw feeds: staged feeds,
current bronze state, silver lines, gold dimensions and facts, inventory
and reports. Each property builds a DataFrame once and reuses it, so a job
that needs several layers shares their plans (and Spark reuses identical
exchanges within one query). Nothing is executed until a job writes or
collects its result, except with ``reuse``, which writes shared layers at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import gold, inventory, silver
from ledgerflow.operators.current import Current, bronze_table
from ledgerflow.operators.staging import quarantine, stage
from ledgerflow.rules import DEFAULT_RULES, Rules
from ledgerflow.schemas import BRONZE
from ledgerflow.sinks.checkpoints import materialize
from ledgerflow.sources.feeds import Feeds
from ledgerflow.sources.sheets import clean_profit_centers

SALES_KINDS = ("invoice", "credit_note")
PURCHASE_KINDS = ("ap_invoice", "ap_credit", "receipt")
TRANSFER_KINDS = ("transfer",)


class Warehouse:
    """Every derived table of one extract folder, built on demand.

    With ``reuse`` the layers that later layers read more than once (current
    master data, the three line tables, the calendar, the
    segment flows) are written once to the checkpoint folder; jobs spanning
    the inventory chain use it, single reports do not need it. The line tables
    then have only the columns that facts and calendar read, so no others are
    shuffled or written.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES,
                 until_batch: int | None = None, reuse: bool = False):
        self.spark = spark
        self.root = root
        self.rules = rules
        self.reuse = reuse
        self.feeds = Feeds(spark, root, until_batch)
        self._current: dict[tuple[str, ...] | None, Current] = {}

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise a layer that later layers read more than once."""
        return materialize(df) if self.reuse else df

    def _keep_lines(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Materialise the ``columns`` of a line table; without ``reuse`` it stays whole."""
        return self._keep(df.select(*columns)) if self.reuse else df

    # staging -----------------------------------------------------------------
    def staged(self, feed: str) -> DataFrame:
        return stage(self.feeds[feed], feed)

    def quarantined(self, feed: str) -> DataFrame:
        return quarantine(self.feeds[feed], feed)

    # bronze ------------------------------------------------------------------
    def bronze(self, table: str) -> DataFrame:
        spec = BRONZE[table]
        return bronze_table(self.feeds, spec)

    def current(self, kinds: Sequence[str] | None = None) -> Current:
        key = tuple(kinds) if kinds is not None else None
        if key not in self._current:
            self._current[key] = Current.from_feeds(self.feeds, kinds)
        return self._current[key]

    # silver ------------------------------------------------------------------
    def silver_sales(self) -> DataFrame:
        return silver.sales(self.current(SALES_KINDS), self.rules, collapse=True)

    def silver_purchases(self, goods_returns: bool = False) -> DataFrame:
        kinds = PURCHASE_KINDS + (("goods_return",) if goods_returns else ())
        return silver.purchases(self.current(kinds), self.rules, collapse=True,
                                goods_returns=goods_returns)

    def silver_transfers(self) -> DataFrame:
        return silver.transfers(self.current(TRANSFER_KINDS), self.rules, collapse=True)

    @cached_property
    def all_kinds(self) -> Current:
        kinds = SALES_KINDS + PURCHASE_KINDS + TRANSFER_KINDS
        if kinds not in self._current:
            self._current[kinds] = Current.from_feeds(self.feeds, kinds, reuse=self.reuse)
        return self._current[kinds]

    def _docs(self, kinds: tuple[str, ...]) -> Current:
        """Documents of ``kinds``; when layers are reused, with master data that all transforms share.

        Each kind feeds one line table, which is kept, so its documents needn't be.
        """
        return self.all_kinds.of_kinds(kinds) if self.reuse else self.current(kinds)

    @cached_property
    def sales_lines(self) -> DataFrame:
        return self._keep_lines(silver.sales(self._docs(SALES_KINDS), self.rules, collapse=False),
                                gold.SALES_FACT_INPUT)

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return self._keep_lines(silver.purchases(self._docs(PURCHASE_KINDS), self.rules, collapse=False),
                                gold.PURCHASE_FACT_INPUT)

    @cached_property
    def transfer_lines(self) -> DataFrame:
        return self._keep_lines(silver.transfers(self._docs(TRANSFER_KINDS), self.rules, collapse=False),
                                gold.TRANSFER_FACT_INPUT)

    # gold --------------------------------------------------------------------
    @cached_property
    def profit_center_sheet(self) -> DataFrame:
        return clean_profit_centers(self.feeds.profit_centers)

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return gold.dim_warehouse(self.feeds.warehouses, self.feeds.locations)

    @cached_property
    def dim_profit_center(self) -> DataFrame:
        return gold.dim_profit_center(self.profit_center_sheet, self.feeds.warehouses)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self._docs(()))

    @cached_property
    def dim_item(self) -> DataFrame:
        return gold.dim_item(self._docs(()))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(gold.dim_date(self.sales_lines, self.purchase_lines,
                                         self.transfer_lines))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales_lines)

    @cached_property
    def fact_purchases(self) -> DataFrame:
        return gold.fact_purchases(self.purchase_lines)

    @cached_property
    def fact_transfers(self) -> DataFrame:
        return gold.fact_transfers(self.transfer_lines)

    @cached_property
    def inventory_flow(self) -> DataFrame:
        return inventory.inventory_flow(self.fact_sales, self.fact_purchases,
                                        self.fact_transfers)

    @cached_property
    def monthly_flow(self) -> DataFrame:
        return inventory.monthly_flow(self.inventory_flow)

    @cached_property
    def flow_by_segment(self) -> DataFrame:
        return self._keep(inventory.flow_by_segment(self.monthly_flow))

    @cached_property
    def rolling_balances(self) -> DataFrame:
        return inventory.rolling_balances(self.flow_by_segment, self.feeds.opening_stock,
                                          self.dim_date)

    @cached_property
    def opening_balances(self) -> DataFrame:
        return inventory.opening_balances(self.rolling_balances)

    @cached_property
    def inventory_statement(self) -> DataFrame:
        return inventory.inventory_statement(self.rolling_balances, self.flow_by_segment,
                                             self.dim_warehouse, self.dim_profit_center)

    @cached_property
    def inventory_reconciliation(self) -> DataFrame:
        return inventory.reconciliation(self.rolling_balances, self.inventory_flow,
                                        self.feeds.opening_stock)
