"""Staging: land a raw feed in its fixed typed shape, quarantining bad rows.

Code and flag columns lose trailing spaces (the source compares them that
way); every other value passes unchanged. A row with a value longer than its
source column allows is not staged: it goes to the quarantine with the
whole raw row as JSON and the name of the first offending column. Both
outputs come from one projection, so a job that writes both scans the feed
once per output and never collects anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.functions.expressions import q
from ledgerflow.schemas import FEED_SCHEMAS, STAGING, StagingSpec

REASON = "_reject_reason"

# parsing a record with these gives back every raw value, microseconds included
JSON_OPTIONS = ("map('ignoreNullFields', 'false', "
                "'timestampNTZFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSS')")
QUARANTINE_COLUMNS = ("source_table", "batch_id", "reason", "failed_record")


def _trimmed(spec: StagingSpec, name: str) -> str:
    return f"rtrim({q(name)})" if name in spec.trim else q(name)


def _reason(spec: StagingSpec, columns: list[str]) -> str:
    """SQL for the name of the first column, in table order, whose trimmed value is too long."""
    checks = [
        f"CASE WHEN length({_trimmed(spec, c)}) > {spec.limits[c]} THEN '{c}' END"
        for c in columns
        if c in spec.limits
    ]
    return f"coalesce({', '.join(checks)})" if checks else "CAST(NULL AS STRING)"


def with_reject_reason(raw: DataFrame, feed: str) -> DataFrame:
    """The raw feed with a ``_reject_reason`` column (null for rows that stage)."""
    spec = STAGING[feed]
    schema = FEED_SCHEMAS[feed]
    cols = [f"CAST({q(f.name)} AS {f.dataType.simpleString()}) AS {q(f.name)}"
            for f in schema.fields]
    return raw.selectExpr(*cols, f"{_reason(spec, schema.fieldNames())} AS {REASON}")


def stage(raw: DataFrame, feed: str) -> DataFrame:
    """Rows that pass staging, trimmed, with exactly the feed's columns and types."""
    return accepted_rows(with_reject_reason(raw, feed), feed)


def accepted_rows(rows: DataFrame, feed: str) -> DataFrame:
    """The staged shape of rows without a reject reason (:func:`with_reject_reason`)."""
    spec = STAGING[feed]
    cols = FEED_SCHEMAS[feed].fieldNames()
    return rows.filter(f"{REASON} IS NULL").selectExpr(
        *[f"{_trimmed(spec, c)} AS {q(c)}" for c in cols]
    )


def quarantine(raw: DataFrame, feed: str, source_table: str | None = None) -> DataFrame:
    """Rows rejected by staging: source table, run, reason and the raw row as JSON."""
    return rejected_records(with_reject_reason(raw, feed), feed, source_table)


def rejected_records(rows: DataFrame, feed: str, source_table: str | None = None) -> DataFrame:
    """The quarantine records of rows that carry a reject reason (:func:`with_reject_reason`)."""
    cols = FEED_SCHEMAS[feed].fieldNames()
    fields = ", ".join(f"'{c}', {q(c)}" for c in cols)
    record = f"to_json(named_struct({fields}), {JSON_OPTIONS})"
    return rows.filter(f"{REASON} IS NOT NULL").selectExpr(
        f"'{source_table or feed}' AS source_table",
        "CAST(batch_id AS BIGINT) AS batch_id",
        f"{REASON} AS reason",
        f"{record} AS failed_record",
    )


def staged_sql(feed: str) -> str:
    """DuckDB/ANSI SQL of the staged feed: codes right-trimmed, over-long rows left out."""
    spec = STAGING[feed]
    cols = FEED_SCHEMAS[feed].fieldNames()
    sel = ", ".join(f"rtrim({c}) AS {c}" if c in spec.trim else c for c in cols)
    ok = " AND ".join(
        f"coalesce(length({'rtrim(' + c + ')' if c in spec.trim else c}), 0) <= {n}"
        for c, n in spec.limits.items())
    return f"SELECT {sel} FROM {feed} WHERE {ok}"


# Cross-check SQL (DuckDB) of two staged feeds.
STAGED_PARTNERS_SQL = staged_sql("partners")
STAGED_ITEM_MASTER_SQL = staged_sql("item_master")
