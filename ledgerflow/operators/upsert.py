"""Keyed upserts (``MERGE``) expressed as keyed aggregations.

A bronze table holds, per key, the one row that survives the sequence of
extraction runs applied to it. Under each policy the survivor depends only
on the *set* of rows delivered, so it can be computed in one keyed
aggregation instead of replaying runs one by one:

``overwrite``
    the row of the latest run;
``newer``
    the row with the greatest version, a null version reading as
    1900-01-01, the earliest run winning ties (a stored row is only replaced
    by a strictly newer one);
``newer_strict``
    the first row when its version is null (a null on either side blocks a
    replacement), otherwise the greatest non-null version, earliest run first.

The same rule applies whether the input is a whole history (a backfill), or
a stored table plus one new run (the nightly upsert), because the stored
rows are themselves the survivors of the earlier runs. The survivor is the
maximum of one struct (ordering fields first, then the row), partially
aggregated before the shuffle, so a hot key costs one row per map task, not
one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import q
from ledgerflow.rules import VERSION_FLOOR
from ledgerflow.schemas import NEWER, NEWER_STRICT, OVERWRITE

SEQ = "batch_id"
REFUSED = "null key, or two different rows for one key, in run "
REFUSED_LOOKUP = "null key, or two different rows for one key, in lookup: "


class MergeRefused(RuntimeError):
    """A run held a null key or two different rows for one key."""


def _floor() -> Column:
    return F.lit(VERSION_FLOOR).cast("timestamp_ntz")


POLICIES = (NEWER, NEWER_STRICT, OVERWRITE)


def _policy_sql(policy: str) -> str:
    """SQL giving the policy name: a constant, or ``policy`` itself as an expression."""
    return f"'{policy}'" if policy in POLICIES else f"({policy})"


def _policy_col(policy: str) -> Column:
    return F.lit(policy) if policy in POLICIES else F.expr(policy)


def _row_sql(columns: Sequence[str]) -> str:
    return "named_struct(" + ", ".join(f"'{c}', {q(c)}" for c in columns) + ")"


def _order_sql(policy: str, version: str | None, seq: str, row: str = "") -> str:
    """SQL for a struct whose maximum is the surviving row under ``policy``; ``row`` may name a struct that holds the version."""
    floor = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"
    v = row + q(version) if version else "CAST(NULL AS TIMESTAMP_NTZ)"
    filled = f"coalesce({v}, {floor})"
    by_run = f"named_struct('a', true, 'b', {floor}, 'c', {seq})"
    newer = f"named_struct('a', true, 'b', {filled}, 'c', -{seq})"
    strict = f"named_struct('a', {v} IS NOT NULL, 'b', {filled}, 'c', -{seq})"
    if policy in POLICIES:
        return {OVERWRITE: by_run, NEWER: newer, NEWER_STRICT: strict}[policy]
    p = _policy_sql(policy)
    return (f"CASE WHEN {p} = '{OVERWRITE}' THEN {by_run} "
            f"WHEN {p} = '{NEWER_STRICT}' THEN {strict} ELSE {newer} END")


def keep_current(
    rows: DataFrame,
    keys: Sequence[str],
    policy: str,
    version: str | None = None,
    seq: str = SEQ,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One surviving row per key under ``policy``.

    ``policy`` is a policy name, or a SQL expression over the key columns
    giving one per key (so several document kinds can share one
    aggregation). ``seq`` is the column holding the application order,
    normally the run id.
    """
    payload = [c for c in rows.columns if c not in keys]
    row = _row_sql(payload)
    seq_sql = f"CAST({q(seq)} AS BIGINT)"
    # max of (ordering, row): the ordering decides; equal orderings only tie copies
    order = _order_sql(policy, version, seq_sql)
    aggs = [F.expr(f"max(named_struct('o', {order}, 'r', {row}))").alias("_best")]
    may_be_strict = version is not None and policy in (NEWER_STRICT,) + (
        () if policy in POLICIES else (policy,))
    if may_be_strict:
        aggs.append(F.expr(f"min(named_struct('s', {seq_sql}, 'r', {row}))").alias("_first"))
    grouped = rows.groupBy(*keys).agg(*aggs, *extra_aggs)
    extra = [c for c in grouped.columns if c not in keys and c not in ("_best", "_first")]
    if may_be_strict:
        pick = (f"CASE WHEN {_policy_sql(policy)} = '{NEWER_STRICT}' "
                f"AND _first.r.{q(version)} IS NULL THEN _first.r ELSE _best.r END")
    else:
        pick = "_best.r"
    kq = [q(k) for k in keys]
    eq = [q(c) for c in extra]
    return grouped.selectExpr(*kq, f"{pick} AS _row", *eq).selectExpr(
        *kq, *[f"_row.{q(c)} AS {q(c)}" for c in payload], *eq)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    policy: str,
    version: str | None = None,
) -> DataFrame:
    """Apply one staged batch to a stored table.

    Returns the new table with an ``_action`` column: ``insert`` for a new
    key, ``update`` for a replaced row (for ``overwrite``, every matched key,
    changed or not), ``keep`` otherwise. Nothing is deleted. Batch columns
    missing from the target are ignored; the caller checks the batch keys
    first (:func:`one_row_per_run`).
    """
    cols = target.columns
    has_seq = SEQ in cols
    t = target.withColumn("_incoming", F.lit(False))
    b = batch.select(*cols).withColumn("_incoming", F.lit(True))
    rows = t.unionByName(b)
    run = F.col(SEQ).cast("long") if has_seq else F.lit(0).cast("long")
    incoming = F.col("_incoming").cast("long")
    if policy == OVERWRITE:
        # the latest run wins; within one run the batch beats the stored copy
        order = run * 2 + incoming
    else:
        # the stored row came first: it wins ties and is the first delivery
        order = F.when(F.col("_incoming"), run).otherwise(F.lit(-1).cast("long"))
    merged = keep_current(
        rows.withColumn("_order", order),
        keys,
        policy,
        version,
        seq="_order",
        extra_aggs=[
            F.max(~F.col("_incoming")).alias("_in_target"),
            F.max(F.col("_incoming")).alias("_in_batch"),
        ],
    )
    action = (
        F.when(~F.col("_in_target"), F.lit("insert"))
        .when(F.lit(policy == OVERWRITE) & F.col("_in_batch"), F.lit("update"))
        .when(F.col("_incoming"), F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    return merged.withColumn("_action", action).select(*cols, "_action")


def delivery_history(
    rows: DataFrame,
    keys: Sequence[str],
    policy: str | Column,
    version: str | None = None,
    seq: str = SEQ,
) -> DataFrame:
    """What each run did to each key: ``insert``, ``update`` or ``ignored``.

    One row per key and run, with the stored row's run and version just
    before that run (``stored_batch_id``, ``stored_version``). Copies are
    dropped first, so each key's window holds at most one row per run.
    """
    v = F.col(version) if version else F.lit(None).cast("timestamp_ntz")
    d = rows.select(*keys, F.col(seq).cast("long").alias(seq), v.alias("_v")).distinct()
    s = F.col(seq)
    earlier = Window.partitionBy(*keys).orderBy(s).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.col("_v"), _floor())
    pol = _policy_col(policy)
    best_newer = F.max(F.struct(filled.alias("f"), (-s).alias("o"), s.alias("b"),
                                F.col("_v").alias("v"))).over(earlier)
    best_strict = F.max(F.struct(F.col("_v").isNotNull().alias("n"), filled.alias("f"),
                                 (-s).alias("o"), s.alias("b"),
                                 F.col("_v").alias("v"))).over(earlier)
    first = F.first(F.struct(s.alias("b"), F.col("_v").alias("v"))).over(earlier)
    prev = F.lag(F.struct(s.alias("b"), F.col("_v").alias("v"))).over(
        Window.partitionBy(*keys).orderBy(s)
    )
    h = d.select(
        *keys, s, F.col("_v"),
        best_newer.alias("_bn"), best_strict.alias("_bs"), first.alias("_first"),
        prev.alias("_prev"),
    )
    strict_first_null = F.col("_first").isNotNull() & F.col("_first.v").isNull()
    stored_b = (
        F.when(pol == OVERWRITE, F.col("_prev.b"))
        .when(pol == NEWER_STRICT,
              F.when(strict_first_null, F.col("_first.b")).otherwise(F.col("_bs.b")))
        .otherwise(F.col("_bn.b"))
    )
    stored_v = (
        F.when(pol == OVERWRITE, F.col("_prev.v"))
        .when(pol == NEWER_STRICT,
              F.when(strict_first_null, F.col("_first.v")).otherwise(F.col("_bs.v")))
        .otherwise(F.col("_bn.v"))
    )
    replaced = (
        F.when(pol == OVERWRITE, F.lit(True))
        .when(pol == NEWER_STRICT,
              F.col("_v").isNotNull() & stored_v.isNotNull() & (F.col("_v") > stored_v))
        .otherwise(filled > F.coalesce(stored_v, _floor()))
    )
    action = (
        F.when(F.col("_first").isNull(), F.lit("insert"))
        .when(replaced, F.lit("update"))
        .otherwise(F.lit("ignored"))
    )
    out = h.select(
        *keys, s,
        F.col("_v").alias("version"),
        action.alias("action"),
        stored_b.alias("stored_batch_id"),
        stored_v.alias("stored_version"),
    )
    return out


def one_row_per_run(rows: DataFrame, keys: Sequence[str], seq: str = SEQ, together: Sequence[str] = ()) -> DataFrame:
    """One row per key and run, and ``_refused``: whether the key is null or has two different rows in that run.

    Copies collapse. Two ranges of row hashes tell different rows apart. Rows are
    shuffled by ``together``, some of the keys, so that a join on these needs no
    further shuffle; by default by all keys.
    """
    payload = [c for c in rows.columns if c not in keys and c != seq]
    cols = ", ".join(q(c) for c in rows.columns)
    per_run = rows.repartition(*(together or keys)).groupBy(*keys, seq).agg(
        F.expr(f"max({_row_sql(payload)})").alias("_r"),
        F.expr(f"min(xxhash64({cols}))").alias("_lo1"),
        F.expr(f"max(xxhash64({cols}))").alias("_hi1"),
        F.expr(f"min(hash({cols}))").alias("_lo2"),
        F.expr(f"max(hash({cols}))").alias("_hi2"),
    )
    refused = " OR ".join([*[f"{q(k)} IS NULL" for k in keys], "_lo1 <> _hi1", "_lo2 <> _hi2"])
    return per_run.selectExpr(*[q(k) for k in keys], q(seq), *[f"_r.{q(c)} AS {q(c)}" for c in payload],
                              f"{refused} AS _refused").select(*rows.columns, "_refused")


def raise_where(rows: DataFrame, refused: str, message: str) -> DataFrame:
    """``rows``; the job fails with the SQL string ``message`` at the first one where ``refused`` holds.

    The check is a filter, so it runs however few columns are read.
    """
    return rows.filter(f"CASE WHEN {refused} THEN CAST(raise_error({message}) AS BOOLEAN) ELSE true END")


def fold_history(
    rows: DataFrame,
    keys: Sequence[str],
    policy: str,
    version: str | None = None,
    scope: Sequence[str] = (),
    seq: str = SEQ,
    together: Sequence[str] = (),
) -> DataFrame:
    """Merge a whole history of runs; a run that a merge must refuse fails the job.

    The feed is read once and shuffled once, by key: the aggregation per key
    and run that collapses copies and the fold of a key's runs both use that
    partitioning, as do joins on ``together`` (see :func:`one_row_per_run`). The
    error names the run, so no run is ever left out unnoticed.
    """
    name = ", ' ', ".join(f"CAST({q(c)} AS STRING)" for c in [*scope, seq])
    checked = raise_where(one_row_per_run(rows, keys, seq, together), "_refused", f"concat_ws('', '{REFUSED}', {name})")
    return keep_current(checked.select(*rows.columns), keys, policy, version, seq)


def _keeps_first(policy: str) -> bool:
    """Whether a key's survivor can depend on its first delivery, so that this has to be stored too."""
    return policy not in (NEWER, OVERWRITE)


def with_arrivals(rows: DataFrame, keys: Sequence[str], policy: str) -> DataFrame:
    """Delivered rows as stored ones: where the policy needs it, with the key's first and greatest delivery so far."""
    row = _row_sql([c for c in rows.columns if c not in keys])
    return rows.selectExpr("*", f"{row} AS _first", f"{row} AS _best") if _keeps_first(policy) else rows


def merge_arrivals(rows: DataFrame, keys: Sequence[str], policy: str, version: str | None = None) -> DataFrame:
    """One stored row per key from stored and delivered rows (:func:`with_arrivals`).

    The result is the same in whatever order, and however often, runs arrive.
    """
    if not _keeps_first(policy):
        return keep_current(rows, keys, policy, version)
    payload = [c for c in rows.columns if c not in (*keys, "_first", "_best")]
    order = _order_sql(policy, version, f"_best.{SEQ}", "_best.")
    grouped = rows.groupBy(*keys).agg(
        F.expr(f"max(named_struct('o', {order}, 'r', _best))").alias("_b"), F.expr(f"min(named_struct('s', _first.{SEQ}, 'r', _first))").alias("_f"))
    blocked = f"{_policy_sql(policy)} = '{NEWER_STRICT}' AND _f.r.{q(version)} IS NULL"
    return grouped.selectExpr(*[q(k) for k in keys], "_f.r AS _first", "_b.r AS _best", f"IF({blocked}, _f.r, _b.r) AS _row").selectExpr(
        *[q(k) for k in keys], *[f"_row.{q(c)} AS {q(c)}" for c in payload], "_first", "_best").select(*rows.columns)


def run_effects(stored: DataFrame | None, delivered: DataFrame, keys: Sequence[str], policy: str, version: str | None = None) -> DataFrame:
    """Rows that each delivered run ``inserted``, ``changed`` and left (``ignored``), applied after ``stored`` in order of run.

    A row is changed if the key's survivor comes from another run than before. Only keys,
    runs and versions are read. ``stored`` is None if nothing was stored before.
    """
    first, best = ("_first.", "_best.") if _keeps_first(policy) else ("", "")
    v = q(version) if version else None

    def deliveries(rows: DataFrame, turn: str) -> DataFrame:
        return rows.selectExpr(*[q(k) for k in keys], f"CAST({turn} AS BIGINT) AS _turn", f"{_order_sql(policy, version, best + SEQ, best)} AS _order",
                               f"{best}{SEQ} AS _run", f"named_struct('b', {first}{SEQ}, 'null', {f'{first}{v} IS NULL' if v else 'false'}) AS _first")

    turns = Window.partitionBy(*keys).orderBy("_turn")
    so_far = turns.rowsBetween(Window.unboundedPreceding, 0)
    blocked = F.expr(f"{_policy_sql(policy)} = '{NEWER_STRICT}'")
    seen = deliveries(delivered, SEQ)
    if stored is not None:
        touched = stored.join(delivered.select(*keys).distinct(), list(keys), "left_semi")
        seen = deliveries(touched, "-1").unionByName(seen)
    seen = seen.select(
        *keys, "_turn", F.max(F.struct("_order", "_run")).over(so_far)["_run"].alias("_best"), F.min("_first").over(so_far).alias("_first"))
    after = seen.withColumn("_after", F.when(blocked & F.col("_first.null"), F.col("_first.b")).otherwise(F.col("_best")))
    changes = after.withColumn("_before", F.lag("_after").over(turns)).filter("_turn >= 0")
    return changes.groupBy(F.col("_turn").alias(SEQ)).agg(
        F.count_if(F.isnull("_before")).alias("inserted"), F.count_if(F.col("_before") != F.col("_after")).alias("changed"),
        F.count_if(F.col("_before") == F.col("_after")).alias("ignored"))
