"""Data-quality checks over the staged feeds and the current bronze state.

Each check returns the offending keys or values with counts, never the
raw rows in bulk, and aggregates before it joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import cast_all, parse_columns
from ledgerflow.operators.current import header_policy
from ledgerflow.operators.upsert import REFUSED, SEQ, delivery_history, one_row_per_run, raise_where

KEY_VIOLATIONS = parse_columns(
    "table_name string, batch_id bigint, key_text string, n_rows bigint"
)
ORPHANS = parse_columns("doc_kind string, doc_entry bigint, n_lines bigint, first_batch_id bigint")
DANGLING = parse_columns("reference string, code string, n_rows bigint")
TWINS = parse_columns(
    "doc_kind string, doc_entry bigint, first_line_num int, n_lines bigint, "
    "quantity decimal(18,6)"
)
STALE = parse_columns(
    "doc_kind string, doc_entry bigint, batch_id bigint, update_date timestamp_ntz, "
    "stored_batch_id bigint, stored_update_date timestamp_ntz"
)
LATE = parse_columns(
    "doc_kind string, doc_entry bigint, doc_date date, first_batch_id bigint, days_late int"
)
DUPLICATE_NUMS = parse_columns(
    "doc_kind string, doc_num string, n_documents bigint, min_doc_entry bigint"
)

# Feeds checked for ambiguous keys, with the key each is merged on.
FEED_KEYS = {
    "doc_headers": ("doc_kind", "doc_entry"),
    "doc_lines": ("doc_kind", "doc_entry", "line_num"),
    "partners": ("card_code",),
    "item_master": ("item_code",),
}


def key_violations(staged: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Keys that make an upsert ambiguous within one run: a null part or two different rows.

    Copies count once. ``key_text`` joins the key parts with ``|``, nulls as
    the empty string; ``n_rows`` counts the distinct rows of that key in the run.
    """
    distinct_rows = staged.distinct()
    per_key = distinct_rows.groupBy(SEQ, *keys).agg(F.count(F.lit(1)).alias("n_rows"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = per_key.filter(null_key | (F.col("n_rows") > 1))
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    df = bad.select(F.lit(table_name).alias("table_name"), SEQ, text.alias("key_text"), "n_rows")
    return cast_all(df, KEY_VIOLATIONS)


def orphan_lines(staged_headers: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Documents whose lines arrived but whose header never did, in any run.

    ``n_lines`` counts the document's current lines (distinct line numbers);
    ``first_batch_id`` is the first run that delivered one.
    """
    per_doc = staged_lines.groupBy("doc_kind", "doc_entry").agg(
        F.count_distinct("line_num").alias("n_lines"), F.min(SEQ).alias("first_batch_id"))
    headers = staged_headers.select("doc_kind", "doc_entry").distinct()
    df = per_doc.join(headers, ["doc_kind", "doc_entry"], "left_anti")
    return cast_all(df, ORPHANS)


def dangling_references(
    references: Sequence[tuple[str, DataFrame, str, str]],
    targets: DataFrame,
) -> DataFrame:
    """Codes pointing to no row of their target, per reference.

    ``references`` holds ``(reference, source_rows, column, target_name)``;
    ``targets`` holds every key as ``_target`` (its target's name) and ``code``.
    Each source is read once for all its references. Codes are first counted
    per reference (so a hot code is one row), then anti-joined to the keys.
    """
    by_source: dict[int, tuple[DataFrame, list[Column]]] = {}
    for ref, rows, column, target in references:
        by_source.setdefault(id(rows), (rows, []))[1].append(F.struct(
            F.lit(ref).alias("reference"), F.lit(target).alias("_target"),
            F.col(column).cast("string").alias("code")))
    parts = [rows.select(F.inline(F.array(*found))) for rows, found in by_source.values()]
    stacked = reduce(DataFrame.unionByName, parts).filter(F.col("code").isNotNull())
    counted = stacked.groupBy("reference", "_target", "code").agg(
        F.count(F.lit(1)).alias("n_rows"))
    df = counted.join(targets, ["_target", "code"], "left_anti")
    return cast_all(df, DANGLING)


def twin_lines(lines: DataFrame) -> DataFrame:
    """Groups of two or more current lines of one document equal in all but their number."""
    same = [c for c in lines.columns if c not in ("line_num", SEQ)]
    df = lines.groupBy(*same).agg(
        F.min("line_num").alias("first_line_num"), F.count(F.lit(1)).alias("n_lines"))
    df = df.filter(F.col("n_lines") >= 2)
    return cast_all(df, TWINS)


def stale_deliveries(staged_headers: DataFrame) -> DataFrame:
    """Header deliveries the merges ignored: not a key's first, and not newer than the stored row.

    A run that the merges refuse fails the audit as well.
    """
    keys = ("doc_kind", "doc_entry")
    per_run = one_row_per_run(staged_headers.drop("extracted_at"), keys)
    rows = raise_where(per_run, "_refused", f"concat_ws(' ', '{REFUSED}', doc_kind, {SEQ})").drop("_refused")
    hist = delivery_history(rows, keys, header_policy(), version="update_date")
    df = hist.filter(F.col("action") == "ignored").select(
        *keys, SEQ, F.col("version").alias("update_date"), "stored_batch_id",
        F.col("stored_version").alias("stored_update_date"),
    )
    return cast_all(df, STALE)


def late_arrivals(staged_headers: DataFrame, max_days: int = 7) -> DataFrame:
    """Documents whose first delivery came more than ``max_days`` after their posting date."""
    first = staged_headers.groupBy("doc_kind", "doc_entry").agg(
        F.min_by(F.struct("doc_date", "extracted_at"), SEQ).alias("_f"),
        F.min(SEQ).alias("first_batch_id"),
    )
    df = first.select(
        "doc_kind", "doc_entry", F.col("_f.doc_date").alias("doc_date"), "first_batch_id",
        F.datediff(F.to_date("_f.extracted_at"), F.col("_f.doc_date")).alias("days_late"),
    ).filter(F.col("days_late") > max_days)
    return cast_all(df, LATE)


def duplicate_doc_numbers(headers: DataFrame) -> DataFrame:
    """Document numbers shared by two or more current documents of one kind."""
    df = headers.filter(F.col("doc_num").isNotNull()).groupBy("doc_kind", "doc_num").agg(
        F.count_distinct("doc_entry").alias("n_documents"),
        F.min("doc_entry").alias("min_doc_entry"),
    ).filter(F.col("n_documents") >= 2)
    return cast_all(df, DUPLICATE_NUMS)


def _late_sql() -> str:
    from ledgerflow.operators.staging import staged_sql

    return (
        f"WITH h AS ({staged_sql('doc_headers')}), f AS (SELECT doc_kind, doc_entry, "
        "min(batch_id) AS first_batch_id, arg_min_null(doc_date, batch_id) AS doc_date, "
        "arg_min_null(extracted_at, batch_id) AS extracted_at FROM h GROUP BY doc_kind, doc_entry) "
        "SELECT doc_kind, doc_entry, doc_date, first_batch_id, "
        "CAST(date_diff('day', doc_date, CAST(extracted_at AS DATE)) AS INTEGER) AS days_late "
        "FROM f WHERE date_diff('day', doc_date, CAST(extracted_at AS DATE)) > 7"
    )


# Cross-check SQL (DuckDB) of the late-arrival audit with max_days = 7.
LATE_ARRIVALS_SQL = _late_sql()
