"""A Merkle manifest of a dataset: one digest that changes when any row does.

Every row is a leaf, the SHA-256 of its fields. The leaves of a group stand in order;
every ``FANOUT`` consecutive nodes become one node, level by level, until one is left.
The groups' last nodes are joined to a root in the same way.

Trees never change. A new leaf makes a version of the tree that shares all nodes of the
old one but the ancestors of the leaf, which are copied. Trees are built over aligned
blocks of leaves, each in one task; the top nodes of the blocks are the leaves of
the next trees, so a version that leaves its block goes on along the path above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from ledgerflow.sinks.checkpoints import materialize

FANOUT = 16


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@dataclass(frozen=True)
class Tree:
    """Digests by level, the leaves first."""

    levels: tuple[tuple[str, ...], ...]

    @classmethod
    def over(cls, leaves: Sequence[str], height: int | None = None) -> Tree:
        """A tree of ``height`` levels above the leaves, or as many as leave one node."""
        made = [tuple(leaves)]
        while len(made) <= height if height is not None else len(made[-1]) > 1:
            made.append(tuple(digest("".join(made[-1][i:i + FANOUT])) for i in range(0, len(made[-1]), FANOUT)))
        return cls(tuple(made))

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def path(self, leaf: int) -> Iterator[tuple[str, str]]:
        """At each level below the top, the digests before and after the ancestor of ``leaf`` in its run."""
        for nodes in self.levels[:-1]:
            run = leaf - leaf % FANOUT
            yield "".join(nodes[run:leaf]), "".join(nodes[leaf + 1:run + FANOUT])
            leaf //= FANOUT

    def replace(self, leaf: int, node: str) -> Version:
        """The version of this tree with another ``leaf``."""
        return Version(self, leaf, copied(node, self.path(leaf)))


@dataclass(frozen=True)
class Version:
    """A tree with one leaf replaced: all nodes are the base's but the leaf and its ancestors, ``own`` from the leaf up."""

    base: Tree
    leaf: int
    own: tuple[str, ...]

    @property
    def top(self) -> str:
        return self.own[-1]

    def node(self, level: int, i: int) -> str:
        return self.own[level] if i == self.leaf // FANOUT ** level else self.base.levels[level][i]


def copied(node: str, path: Iterable[tuple[str, str]]) -> tuple[str, ...]:
    """``node`` and its ancestors along a path, each made anew from its unchanged siblings."""
    own = [node]
    for before, after in path:
        own.append(digest(before + own[-1] + after))
    return tuple(own)


def ranked(rows: DataFrame, group: str | None, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position``, from 0 in the order of the columns ``order`` within ``group``, and ``total``, the group's size.

    Rows are dealt by ranges of group and order, so a large group spreads over many
    tasks; only the sizes of the ranges are added up in one place.
    """
    groups = [group] if group else []
    dealt = materialize(rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    sizes = dealt.groupBy(*groups, "_range").count()
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*(F.col(g).alias("_group") for g in groups), F.col("_range").alias("_of"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"), F.sum("count").over(whole).alias("total"))
    same = F.col("_range") == F.col("_of")
    joined = dealt.join(offsets, same & F.col(group).eqNullSafe(F.col("_group")) if group else same)
    inside = Window.partitionBy(*groups, "_range").orderBy(*order)
    return joined.withColumn("position", F.col("_offset") + F.row_number().over(inside) - 1).drop("_range", "_of", "_offset", "_group")


NODE = "group string, position bigint, total bigint, node string"
PATH = "array<struct<before: string, after: string>>"
ARROW_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("group", F.expr(f"position DIV {FANOUT ** levels}"))


def tree_over(block: pa.Table, levels: int) -> tuple[Tree, pa.Table]:
    """The tree over one block's nodes, and these in order; a group of several blocks has full height in each."""
    block = block.sort_by("position")
    return Tree.over(block["node"].to_pylist(), levels if block["total"][0].as_py() > FANOUT ** levels else None), block


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the tables of block tops above them, up to one node for each group."""
    def top(block: pa.Table) -> pa.Table:
        tree, block = tree_over(block, levels)
        at, total = (block[c][0].as_py() for c in ("position", "total"))
        return pa.table([block["group"][:1], [at // FANOUT ** levels], [-(-total // FANOUT ** levels)], [tree.top]], ["group", "position", "total", "node"])

    tables, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while len(tables) == 1 or most > 1:
        tables.append(materialize(blocks(tables[-1].select("group", "position", "total", "node"), levels).applyInArrow(top, NODE)))
        most = -(-most // FANOUT ** levels)
    return tables


def paths(tables: Sequence[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """The paths of the first of some :func:`climb` ``tables``, given those of the last, table by table downwards."""
    def with_path(block: pa.Table, above: pa.Table) -> pa.Table:
        tree, block = tree_over(block, levels)
        rest = above["path"][0].as_py()
        own = [[{"before": b, "after": a} for b, a in tree.path(i)] + rest for i in range(len(block))]
        return pa.table([block["group"], block["position"], pa.array(own, ARROW_PATH)], ["group", "position", "path"])

    for nodes in reversed(tables[:-1]):
        below = blocks(nodes.select("group", "position", "total", "node"), levels)
        top = materialize(below.cogroup(top.groupBy("group", "position")).applyInArrow(with_path, f"group string, position bigint, path {PATH}"))
    return top


def manifest(rows: DataFrame, group: str, order: str, leaf: Column, found: Column, levels: int = 3) -> DataFrame:
    """The manifest of ``rows``, and the root that each row gives as it is found later.

    ``leaf`` is the digest of a row as recorded, ``found`` that of the row as it is now.
    Groups are ordered by name and rows in a group by ``order``, both null first; rows
    of equal order stand by their digests. Returns the columns ``group`` and ``order``
    under their names, ``leaf``, ``subroot`` (top node of the group), ``root``,
    ``proof`` (the digests of all siblings on the way to the root, level by level, each
    level from left to right) and ``folded_root``, the root of the version with the
    found leaf. A block holds ``FANOUT ** levels`` leaves. An empty table gives no rows.
    """
    leaves = rows.select(F.col(group).cast("string").alias("group"), F.col(order).alias("key"), leaf.alias("node"), found.alias("found"))
    tables = climb(materialize(ranked(leaves, "group", ["key", "node"])), levels)
    # the top nodes of all groups are the leaves of one more tree
    tops = materialize(ranked(tables[-1].select(F.col("group").alias("name"), "node"), None, ["name"]).withColumn("group", F.lit("")))
    forest = climb(tops, levels)
    root = forest[-1].select(F.col("node").alias("root"), "group")
    start = forest[-1].select("group", "position", F.expr(f"CAST(array() AS {PATH})").alias("path"))
    known = materialize(tops.join(paths(forest, start, levels), ["group", "position"]).join(root, "group").select(
        F.col("name").alias("group"), F.lit(0).cast("bigint").alias("position"), F.col("node").alias("subroot"), "root", "path"))
    ends = known.select(F.col("group").alias("name"), "subroot", "root")
    above = paths(tables[1:], known, levels).select("group", "position", "path").join(ends, F.col("group").eqNullSafe(F.col("name")))

    def judged(block: pa.Table, top: pa.Table) -> pa.Table:
        tree, block = tree_over(block, levels)
        rest = [(p["before"], p["after"]) for p in top["path"][0].as_py()]
        upper = "".join(chain.from_iterable(rest))
        proofs = ["".join(chain.from_iterable(tree.path(i))) + upper for i in range(len(block))]
        # a version goes on along the path above its block
        roots = [copied(tree.replace(i, node).top, rest)[-1] for i, node in enumerate(block["found"].to_pylist())]
        ends = [pa.array([top[c][0].as_py()] * len(block), pa.string()) for c in ("subroot", "root")]
        return pa.table([block["group"], block["key"], block["node"], *ends, pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                        [group, order, "leaf", "subroot", "root", "proof", "folded_root"])

    key = leaves.schema["key"].dataType.simpleString()
    return blocks(tables[0], levels).cogroup(above.groupBy("group", "position")).applyInArrow(
        judged, f"`{group}` string, `{order}` {key}, leaf string, subroot string, root string, proof string, folded_root string")


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)
