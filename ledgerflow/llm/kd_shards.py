"""Shards of near-equal bytes as the leaves of a k-d tree over document metadata.

Starting from all rows, each node is split along the dimension in which its rows
spread widest, at the weighted quantile that gives both sides their share of the
bytes. Documents with similar metadata end up in the same shard. Everything is a
DataFrame aggregation: a cut is found digit by digit from histograms of bounded
size, and only one cut per node reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.running import spread, with_start
from ledgerflow.sinks.checkpoints import materialize

PLACE_BITS, TIE_BITS, DIGIT_BITS = 31, 29, 15


def with_rank(rows: DataFrame, column: str, rank: str) -> DataFrame:
    """``rows`` with the place of their value among the sorted distinct values of ``column``; null for null.

    Values that begin alike still lie apart. They are sorted in ranges, so many
    distinct ones are never in one place: only the sizes of the ranges are.
    """
    values = rows.select(F.col(column).alias("_value")).filter("_value IS NOT NULL").distinct()
    ranged = materialize(values.repartitionByRange("_value").select("_value", F.spark_partition_id().alias("_range")))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy("_value"))
    ranks = materialize(ranged.withColumn("_inside", inside).join(starts, "_range").select("_value", (F.col("_before") + F.col("_inside")).alias(rank)))
    return rows.join(ranks, F.col(column) == F.col("_value"), "left").drop("_value")


def kd_shards(rows: DataFrame, dimensions: Mapping[str, Column], size: Column, shards: int, key: str) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``dimensions`` are numeric; null counts as lowest. Rows equal in the split
    dimension are ordered by a hash of ``key``, so a value that most rows share
    is cut like any other; a cut lies between two rows, whichever side of the
    quantile is nearer. Null sizes count as 0. An empty table gives an empty result.
    """
    named = list(dimensions)
    sized = materialize(rows.withColumns({
        "size": F.coalesce(size, F.lit(0)).cast("bigint"), **{f"_d{i}": dimensions[d].cast("double") for i, d in enumerate(named)}}))
    ends = sized.agg(*[f(f"_d{i}").alias(f"{f.__name__}{i}") for i in range(len(named)) for f in (F.min, F.max)]).first()
    tie = F.shiftright(spread(key), 63 - TIE_BITS)

    def line(i: int) -> Column:
        low, high = ends[f"min{i}"], ends[f"max{i}"]
        span = (high - low) if low is not None and high > low else 1.0
        place = F.coalesce((F.col(f"_d{i}") - F.lit(low)) / span, F.lit(0.0)) * (2 ** PLACE_BITS - 1)
        return F.shiftleft(place.cast("bigint"), TIE_BITS).bitwiseOR(tie)

    lines = [f"_line{i}" for i in range(len(named))]
    placed = materialize(sized.withColumns({c: line(i) for i, c in enumerate(lines)}).drop(*[f"_d{i}" for i in range(len(named))]))
    placed, leaves = placed.withColumn("shard", F.lit(0)), {0: shards}
    while any(n > 1 for n in leaves.values()):
        open_leaves = {first: n for first, n in leaves.items() if n > 1}
        # written, since a plan that nests the cuts of all levels outgrows what Spark can compile
        placed = materialize(placed.withColumn("shard", _sides(_cuts(placed, lines, open_leaves), open_leaves)))
        for first, n in open_leaves.items():
            leaves |= {first: n // 2, first + n // 2: n - n // 2}
    dealt = placed.drop(*lines).withColumns({"_one": F.lit(1), "_order": spread(key)})
    return with_start(dealt, ["shard"], "_order", "_one", "slot").drop("_one", "_order")


def _sides(cuts: dict[int, tuple[str, int]], leaves: dict[int, int]) -> Column:
    """The new node of every row: rows from the cut on go to the node's second half."""
    out = F.col("shard")
    for first, (line, cut) in cuts.items():
        out = F.when((F.col("shard") == first) & (F.col(line) >= cut), first + leaves[first] // 2).otherwise(out)
    return out


def _cuts(rows: DataFrame, lines: list[str], leaves: dict[int, int]) -> dict[int, tuple[str, int]]:
    """For each node, the line along which it is split and the first position of the second half."""
    rows = rows.filter(F.col("shard").isin(*leaves)).withColumnRenamed("shard", "node")
    reach = [(F.max(c) - F.min(c)).alias(c) for c in lines]
    spans = rows.groupBy("node").agg(F.sum("size").alias("size"), *reach).collect()
    widest = {r["node"]: max(lines, key=lambda c: r[c] >> TIE_BITS) for r in spans}
    wanted = {r["node"]: r["size"] * (leaves[r["node"]] // 2) / leaves[r["node"]] for r in spans}
    if not widest:
        return {}
    at = F.coalesce(*[F.when(F.col("node") == n, F.col(c)) for n, c in widest.items()])
    rows = rows.select("node", "size", at.alias("at"))
    known, before = dict.fromkeys(widest, 0), dict.fromkeys(widest, 0)
    held: dict[int, int] = {}
    for low in range(PLACE_BITS + TIE_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        prefix = F.coalesce(*[F.when(F.col("node") == n, F.lit(k)) for n, k in known.items()])
        digit = F.shiftright("at", low)
        bars = rows.filter(F.shiftright("at", low + DIGIT_BITS) == prefix).groupBy("node", digit.alias("digit")).agg(F.sum("size").alias("size"))
        reached = F.sum("size").over(Window.partitionBy("node").orderBy("digit"))
        goal = F.coalesce(*[F.when(F.col("node") == n, F.lit(float(wanted[n] - before[n]))) for n in known])
        crossing = bars.withColumn("reached", reached).filter(F.col("reached") >= goal).groupBy("node").agg(
            F.min(F.struct("digit", "size", "reached")).alias("c"))
        for r in crossing.select("node", "c.*").collect():
            known[r["node"]] = r["digit"]
            before[r["node"]] += r["reached"] - r["size"]
            held[r["node"]] = r["size"]
    # the row at the quantile goes to the side that ends up nearer to its share
    return {n: (widest[n], k + (wanted[n] - before[n] > held.get(n, 0) / 2)) for n, k in known.items()}
