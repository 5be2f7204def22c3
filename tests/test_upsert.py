"""Merge rules: the hand-computed truth table, and the fold against a sequential replay."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import bag
from ledgerflow.operators.upsert import (
    delivery_history,
    keep_current,
    one_row_per_run,
    upsert,
)
from ledgerflow.schemas import NEWER, NEWER_STRICT, OVERWRITE

SCHEMA = "k int, batch_id bigint, v timestamp_ntz, x string"
D1, D2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)

# (target version, batch version) cases; key 7 is only in the target, key 8 only in the batch
CASES = [(D1, D2), (D2, D2), (D2, D1), (None, D1), (D1, None), (None, None)]


def _tables(spark):
    target = [(i, 1, tv, "old") for i, (tv, _) in enumerate(CASES)] + [(7, 1, D1, "old")]
    batch = [(i, 2, bv, "new") for i, (_, bv) in enumerate(CASES)] + [(8, 2, None, "new")]
    return spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA)


@pytest.mark.parametrize("policy,expected,affected", [
    (NEWER, ["new", "old", "old", "new", "old", "old"], 3),
    (NEWER_STRICT, ["new", "old", "old", "old", "old", "old"], 2),
    (OVERWRITE, ["new"] * 6, 7),
])
def test_truth_table(spark, policy, expected, affected):
    target, batch = _tables(spark)
    out = {r["k"]: r for r in upsert(target, batch, ["k"], policy, "v").collect()}
    assert [out[i]["x"] for i in range(6)] == expected
    assert out[7]["x"] == "old" and out[7]["_action"] == "keep"
    assert out[8]["x"] == "new" and out[8]["_action"] == "insert"
    assert sum(r["_action"] != "keep" for r in out.values()) == affected


def test_winning_null_overwrites_a_value(spark):
    target = spark.createDataFrame([(1, 1, D1, "kept")], SCHEMA)
    batch = spark.createDataFrame([(1, 2, D2, None)], SCHEMA)
    assert upsert(target, batch, ["k"], NEWER, "v").first()["x"] is None


def test_empty_batch_changes_nothing(spark):
    target, _ = _tables(spark)
    batch = spark.createDataFrame([], SCHEMA)
    out = upsert(target, batch, ["k"], NEWER, "v")
    assert out.filter("_action <> 'keep'").count() == 0
    assert bag(out.drop("_action").collect()) == bag(target.collect())


def test_refused_runs(spark):
    rows = spark.createDataFrame(
        [(1, 1, D1, "a"), (1, 1, D1, "a"),   # copies are fine
         (2, 2, D1, "a"), (2, 2, D1, "b"),   # two different rows: refused
         (None, 3, D1, "a")],                # null key: refused
        SCHEMA)
    assert sorted(r["batch_id"] for r in one_row_per_run(rows, ["k"]).filter("_refused").collect()) == [2, 3]


def _sequential(runs, policy):
    """Apply runs one at a time, as the source merge does; returns {key: (batch, v, x)}."""
    floor = dt.datetime(1900, 1, 1)
    table = {}
    for b in sorted(runs):
        for k, v, x in runs[b]:
            if k not in table:
                table[k] = (b, v, x)
                continue
            sv = table[k][1]
            if policy == OVERWRITE:
                replace = True
            elif policy == NEWER:
                replace = (v or floor) > (sv or floor)
            else:
                replace = v is not None and sv is not None and v > sv
            if replace:
                table[k] = (b, v, x)
    return table


@pytest.mark.parametrize("policy", [NEWER, NEWER_STRICT, OVERWRITE])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_equals_sequential_replay(spark, policy, seed):
    rnd = random.Random(seed)
    days = [None, D1, D2, dt.datetime(2024, 1, 3)]
    runs = {}
    for b in range(1, 9):
        keys = rnd.sample(range(12), rnd.randint(0, 8))
        runs[b] = [(k, rnd.choice(days), f"r{b}k{k}") for k in keys]
    rows = [(k, b, v, x) for b, rs in runs.items() for k, v, x in rs]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["k"]: (r["batch_id"], r["v"], r["x"])
           for r in keep_current(df, ["k"], policy, "v").collect()}
    assert got == _sequential(runs, policy)
    # folding the runs in two steps gives the same table
    first = keep_current(df.filter("batch_id <= 4"), ["k"], policy, "v")
    later = df.filter("batch_id > 4")
    two_step = upsert(first, later, ["k"], policy, "v").drop("_action")
    assert {r["k"]: (r["batch_id"], r["v"], r["x"]) for r in two_step.collect()} == got
    # replaying every run again changes nothing
    again = upsert(two_step, df, ["k"], policy, "v")
    assert {r["k"]: (r["batch_id"], r["v"], r["x"]) for r in again.collect()} == got


def test_history_marks_ignored_deliveries(spark):
    rows = spark.createDataFrame(
        [(1, 1, D2, "a"), (1, 2, D1, "stale"), (1, 3, None, "null"), (1, 4, D2, "tie")], SCHEMA)
    hist = {r["batch_id"]: r for r in delivery_history(rows, ["k"], NEWER, "v").collect()}
    assert hist[1]["action"] == "insert"
    assert [hist[b]["action"] for b in (2, 3, 4)] == ["ignored"] * 3
    assert all(hist[b]["stored_batch_id"] == 1 for b in (2, 3, 4))
    strict = {r["batch_id"]: r["action"]
              for r in delivery_history(rows.filter("batch_id <> 1"), ["k"], NEWER_STRICT,
                                        "v").collect()}
    assert strict == {2: "insert", 3: "ignored", 4: "update"}
    assert F is not None
