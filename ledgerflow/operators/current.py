"""Current state of the bronze tables, derived from staged extraction runs.

Each function returns what the matching bronze merge leaves after every run
has been applied in order. A run that a merge would refuse (a null key, or one
key with two different rows in a run) fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.staging import stage, staged_sql
from ledgerflow.operators.upsert import REFUSED_LOOKUP, SEQ, fold_history, raise_where
from ledgerflow.schemas import (
    ALL_HEADER_COLUMNS,
    ALL_LINE_COLUMNS,
    BRONZE,
    NEWER,
    NEWER_STRICT,
    OVERWRITE,
    STRICT_KINDS,
    BronzeSpec,
)
from ledgerflow.sinks.checkpoints import materialize
from ledgerflow.sources.feeds import Feeds

CODE_LISTS = (
    "agents", "sales_classes", "item_classes", "item_categories", "item_subcategories",
    "item_subcategories2", "item_suppliers",
)


def header_policy() -> str:
    """SQL for the upsert policy of a header row, by its document kind."""
    kinds = ", ".join(f"'{k}'" for k in STRICT_KINDS)
    return f"CASE WHEN doc_kind IN ({kinds}) THEN '{NEWER_STRICT}' ELSE '{NEWER}' END"


def current_documents(staged_headers: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Current header per ``(doc_kind, doc_entry)``, each kind under its own merge rule.

    Goods returns follow the receipts' rule. All kinds share one aggregation.
    """
    rows = staged_headers
    if kinds is not None:
        rows = rows.filter(F.col("doc_kind").isin(list(kinds)))
    rows = rows.select(*ALL_HEADER_COLUMNS)
    return fold_history(rows, ("doc_kind", "doc_entry"), header_policy(), "update_date",
                        scope=("doc_kind",))


def current_lines(staged_lines: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Current line per ``(doc_kind, doc_entry, line_num)``: the latest run's row.

    The lines of a document stay together, ready for a join with its header.
    """
    rows = staged_lines
    if kinds is not None:
        rows = rows.filter(F.col("doc_kind").isin(list(kinds)))
    rows = rows.select(*ALL_LINE_COLUMNS)
    return fold_history(rows, ("doc_kind", "doc_entry", "line_num"), OVERWRITE,
                        scope=("doc_kind",), together=("doc_kind", "doc_entry"))


def one_batch(rows: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """A lookup delivered as one batch, one row per ``scope`` value and key; copies count once.

    A null key, or one with two different rows, fails the job, as a merge refuses such
    a batch whole.
    """
    payload = [c for c in rows.columns if c not in keys and c not in scope]
    row = "named_struct(" + ", ".join(f"'{c}', `{c}`" for c in payload) + ")"
    per_key = rows.groupBy(*scope, *keys).agg(F.expr(f"min({row})").alias("_lo"),
                                              F.expr(f"max({row})").alias("_hi"))
    refused = " OR ".join(["NOT _lo <=> _hi", *(f"`{k}` IS NULL" for k in keys)])
    where = ", ' ', ".join(f"CAST(`{c}` AS STRING)" for c in (*scope, *keys))
    checked = raise_where(per_key, refused, f"concat_ws('', '{REFUSED_LOOKUP}', {where})")
    return checked.selectExpr(*scope, *keys, *[f"_lo.`{c}` AS `{c}`" for c in payload])


def current_code_lists(code_lists: DataFrame) -> DataFrame:
    """Every code list as its merge leaves it, keyed ``(list_name, code)``.

    Codes lose trailing spaces. Each list is one batch; a null or repeated code
    fails the job. All lists share one aggregation.
    """
    rows = code_lists.select("list_name", F.rtrim("code").alias("code"), "name")
    return one_batch(rows, ("code",), scope=("list_name",))


def bronze_rows(feeds: Feeds, spec: BronzeSpec, staged: DataFrame | None = None) -> DataFrame:
    """The rows one merge reads: its feed, staged, restricted to its kind or list."""
    if spec.feed in ("doc_headers", "doc_lines", "partners", "item_master"):
        rows = staged if staged is not None else stage(feeds[spec.feed], spec.feed)
        if spec.kind is not None:
            rows = rows.filter(F.col("doc_kind") == spec.kind)
        return rows.select(*spec.columns)
    if spec.list_name is not None:
        rows = feeds["code_lists"].filter(F.col("list_name") == spec.list_name)
        return rows.select(F.rtrim("code").alias("code"), "name")
    return feeds[spec.feed].select(*spec.columns)


def bronze_table(feeds: Feeds, spec: BronzeSpec, staged: DataFrame | None = None) -> DataFrame:
    """A bronze table after every run of its feed has been merged in order."""
    rows = bronze_rows(feeds, spec, staged)
    if SEQ not in spec.columns:
        return one_batch(rows, spec.keys).select(*spec.columns)
    return fold_history(rows, spec.keys, spec.policy, spec.version).select(*spec.columns)


def _split_lists(all_lists: DataFrame) -> dict[str, DataFrame]:
    return {
        name: all_lists.filter(F.col("list_name") == name).select("code", "name")
        for name in CODE_LISTS
    }


class Current:
    """Current bronze state used by the silver and gold transforms.

    Each table is built on first use, so a job pays only for the plans it
    reads. ``kinds`` restricts the document tables to some document kinds;
    the filter reaches the scan.
    """

    def __init__(self, feeds: Feeds, kinds: Sequence[str] | None = None,
                 reuse: bool = False, masters: Current | None = None):
        self.feeds = feeds
        self.kinds = kinds
        self.reuse = reuse
        self.masters = masters

    def _keep(self, df: DataFrame) -> DataFrame:
        """With ``reuse``, materialise a table that several joins of one job read."""
        return materialize(df) if self.reuse else df

    def _master(self, name: str) -> DataFrame:
        """Master data and lookups, taken from ``masters`` if that state was given."""
        return getattr(self.masters, name) if self.masters else self._keep(bronze_table(self.feeds, BRONZE[name]))

    def of_kinds(self, kinds: Sequence[str]) -> Current:
        """Some document kinds beside the master data of this state.

        The documents are not materialised, so this suits a transform that alone reads its kinds.
        """
        return Current(self.feeds, kinds, masters=self)

    @classmethod
    def from_feeds(cls, feeds: Feeds, kinds: Sequence[str] | None = None,
                   reuse: bool = False) -> Current:
        """Derive the current state lazily from the raw feeds of one extract folder.

        With ``reuse`` the document tables are materialised too, for jobs that
        read them from several transforms.
        """
        return cls(feeds, kinds, reuse)

    @cached_property
    def headers(self) -> DataFrame:
        """All document kinds, keyed ``(doc_kind, doc_entry)``."""
        return self._keep(
            current_documents(stage(self.feeds.doc_headers, "doc_headers"), self.kinds))

    @cached_property
    def lines(self) -> DataFrame:
        """All document kinds, keyed ``(doc_kind, doc_entry, line_num)``."""
        return self._keep(current_lines(stage(self.feeds.doc_lines, "doc_lines"), self.kinds))

    @cached_property
    def customers(self) -> DataFrame:
        return self._master("customers")

    @cached_property
    def items(self) -> DataFrame:
        return self._master("items")

    @cached_property
    def item_groups(self) -> DataFrame:
        return self._master("item_groups")

    @cached_property
    def series(self) -> DataFrame:
        return self._master("series")

    @cached_property
    def code_lists(self) -> DataFrame:
        """Every code list, keyed ``(list_name, code)``."""
        return self.masters.code_lists if self.masters else self._keep(current_code_lists(self.feeds.code_lists))

    @cached_property
    def lists(self) -> dict[str, DataFrame]:
        return _split_lists(self.code_lists)


def _bronze_sql(spec: BronzeSpec) -> str:
    cols = ", ".join(spec.columns)
    keys = ", ".join(spec.keys)
    if spec.list_name is not None:
        return (f"SELECT DISTINCT rtrim(code) AS code, name FROM code_lists "
                f"WHERE list_name = '{spec.list_name}'")
    if spec.feed not in ("doc_headers", "doc_lines", "partners", "item_master"):
        return f"SELECT DISTINCT {cols} FROM {spec.feed}"
    where = f"WHERE doc_kind = '{spec.kind}'" if spec.kind else ""
    rows = f"SELECT DISTINCT {cols} FROM ({staged_sql(spec.feed)}) s {where}"
    if spec.policy == OVERWRITE:
        order = "batch_id DESC"
    elif spec.policy == NEWER:
        order = "coalesce(update_date, TIMESTAMP '1900-01-01 00:00:00') DESC, batch_id"
    else:
        order = ("CASE WHEN fv IS NULL THEN batch_id <> fb ELSE update_date IS NULL END, "
                 "update_date DESC, batch_id")
    return (
        f"WITH r AS ({rows}), f AS (SELECT *, "
        f"first_value(update_date) OVER (PARTITION BY {keys} ORDER BY batch_id) AS fv, "
        f"min(batch_id) OVER (PARTITION BY {keys}) AS fb FROM r) "
        if spec.version else f"WITH f AS ({rows}) "
    ) + (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY {order}) AS rn FROM f) t WHERE rn = 1"
    )


# Cross-check SQL (DuckDB, over the feeds registered as views) of every bronze
# table after all runs are merged, used to cross-check the keyed fold.
BRONZE_TABLE_SQL: dict[str, str] = {name: _bronze_sql(spec) for name, spec in BRONZE.items()}
