"""Connected components of a large graph, by repeated contraction.

Each round maps every node to the smallest node of its closed neighbourhood
and contracts the edges through that map, until no edge is left; the maps are
then composed backwards. Odd rounds order nodes by a fresh hash, which
shrinks any graph by a constant share on average, chains included; even
rounds order them by id, which dissolves stars at once. Neighbourhoods are
only ever reduced to a minimum, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sinks.checkpoints import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node on an edge.

    ``edges`` has two columns of comparable ids; direction, repeats and loops
    don't matter, and edges with a null end are ignored. No edges give an
    empty result.
    """
    a, b = edges.columns
    current = _tidy(edges.select(F.col(a).alias("a"), F.col(b).alias("b")))
    kind = current.schema["a"].dataType
    maps: list[DataFrame] = []
    while not current.isEmpty():
        turn = len(maps)

        def ranked(node: str):
            rank = F.xxhash64(F.lit(turn), node) if turn % 2 else F.lit(0).cast("long")
            return F.struct(rank.alias("rank"), F.col(node).alias("node"))

        both = current.union(current.select("b", "a"))
        step = materialize(both.groupBy("a").agg(F.min(ranked("b")).alias("best")).select(
            F.col("a").alias("node"), F.least("best", ranked("a"))["node"].alias("target")))
        maps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("target").alias("a2"))
        right = step.select(F.col("node").alias("b"), F.col("target").alias("b2"))
        current = _tidy(current.join(left, "a").join(right, "b").select(
            F.col("a2").alias("a"), F.col("b2").alias("b")))
    if not maps:
        empty = F.lit(None).cast(kind)
        return current.select(empty.alias("node"), empty.alias("component"))
    roots = maps.pop()
    while maps:
        upper = roots.select(F.col("node").alias("target"), F.col("target").alias("root"))
        roots = maps.pop().join(upper, "target", "left").select(
            "node", F.coalesce("root", "target").alias("target"))
    roots = materialize(roots)
    lowest = materialize(roots.groupBy("target").agg(F.min("node").alias("component")))
    return roots.join(lowest, "target").select("node", "component")


def _tidy(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
