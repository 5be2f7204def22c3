"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sinks.checkpoints import materialize

RANGES = 1024


def with_start(rows: DataFrame, groups: Sequence[str], order: str, value: str, start: str = "start") -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before each one in its group.

    ``order`` is a column of evenly spread non-negative longs, such as a hash
    without its sign bit. A group is cut into ranges of it, so a group that
    holds most rows still spreads over many tasks: only range totals, at most
    ``RANGES`` a group, are summed in one place.
    """
    ranged = rows.withColumn("_range", F.shiftright(order, 53))
    totals = ranged.groupBy(*groups, "_range").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(totals.select(*groups, "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*groups, "_range").orderBy(order, value).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, [*groups, "_range"]).withColumn(
        start, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_range", "_offset")


def spread(*columns: str):
    """An even non-negative long from columns, for :func:`with_start`."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(2 ** 63 - 1))
