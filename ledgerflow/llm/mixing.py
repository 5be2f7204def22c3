"""Mixing sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots of equal token counts. The points of the van der
Corput sequence are mapped through the sources' cumulative shares, so that every
stretch of the mix, not only the whole, holds each source in about its share.
The slots of a source are ranked and take its shuffled documents block by block;
a source whose target exceeds its size starts again from its first block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.running import spread, with_start
from ledgerflow.sinks.checkpoints import materialize

WORD = r"[^ \t-\r]+"


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's ``target``: ``share`` of all words dealt by weight, at most ``most`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``. The weights go
    to the sources in code point order, null last, repeating. What a full source
    can't take is dealt to the others by weight: all stop at one common level a
    unit of weight, found from running sums in the order in which sources fill.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("number", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1)))
    filled = weighed.withColumn("room", F.col("source_size") * float(most)).withColumn("full_at", F.col("room") / F.col("weight"))
    order = every.orderBy("full_at", "number")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = filled.withColumn("level", level)
    # the first source that the level doesn't fill sets it for all that follow
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number", "level"))).over(every)["level"]
    return levels.withColumn("target", F.least("room", F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))).select(
        "source", "number", "source_size", "target")


def schedule(targets: DataFrame, slots: int) -> tuple[DataFrame, int]:
    """The slots of every source, ``rank``ed by their ``position`` in the mix, and the words in a slot."""
    total = targets.agg(F.sum("target")).first()[0] or 0
    words = max(1, -(-int(total) // slots))
    counted = targets.withColumn("slots", F.ceil(F.round("target") / words).cast("bigint"))
    ahead = Window.partitionBy(F.lit(0)).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    shares = materialize(counted.filter("slots > 0").withColumn("low", F.coalesce(F.sum("slots").over(ahead), F.lit(0))))
    bits = max(1, int(shares.agg(F.sum("slots")).first()[0] or 1).bit_length())
    # point n of the sequence is n with its bits reversed; a source owns the points in its share
    point = F.explode(F.sequence("low", F.col("low") + F.col("slots") - 1))
    position = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("bigint")
    order = Window.partitionBy("number").orderBy("position")
    return shares.select("number", point.alias("point")).select("number", position.alias("position")).withColumn(
        "rank", F.row_number().over(order).cast("bigint") - 1), words


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        slots: int = 1 << 16, seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents, and the documents with their sizes and targets.

    Pieces: ``position`` (slot in the mix), ``doc_id``, ``turn`` (0 for the first
    time a document is read), and ``word_from``/``word_to``. Documents: one row per
    ``doc_id`` with ``size`` in words, ``source_size`` and ``target``. The pieces of
    a source add up to its rounded target, and a document is taken at most
    ``most`` times, rounded up. Rows that repeat a ``doc_id`` count as one document,
    the largest; a null source is a source; documents without words give no pieces.
    The same input gives the same mix. ``slots`` sets how finely sources alternate.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).groupBy("doc_id").agg(
        F.max(F.struct("size", "source")).alias("d")).select("doc_id", "d.*")
    sized = materialize(sized)
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    documents = sized.join(F.broadcast(targets) if _few(targets) else targets, sized.source.eqNullSafe(targets.source)).select(
        "doc_id", "size", "number", "source_size", "target")
    documents = materialize(with_start(documents.withColumn("order", spread("doc_id", F.lit(seed))), ["number"], "order", "size"))
    plan, words = schedule(targets, slots)
    turns = F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)))
    begin = F.col("turn") * F.col("source_size") + F.col("start")
    read = documents.filter("size > 0").withColumn("turn", turns).withColumn("begin", begin).withColumn(
        "end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("bigint"))).filter("begin < end")
    blocks = F.explode(F.sequence(F.floor(F.col("begin") / words), F.floor((F.col("end") - 1) / words)))
    pieces = read.withColumn("rank", blocks).join(plan, ["number", "rank"]).select(
        "position", "doc_id", "turn",
        (F.greatest("begin", F.col("rank") * words) - F.col("begin")).alias("word_from"),
        (F.least("end", (F.col("rank") + 1) * words) - F.col("begin")).alias("word_to"))
    return pieces, documents.select("doc_id", "size", "source_size", "target")


def _few(targets: DataFrame, most: int = 100_000) -> bool:
    """Whether the per-source table is small enough to send to every task."""
    return targets.count() <= most


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, in its order and with their own columns.

    A document is returned once for each turn in which it is taken; where a turn
    takes part of it, ``text`` is cut to those words. Rows are sorted by the slot in
    which they begin, within and across partitions. Options are those of :func:`mix`.
    """
    pieces, sizes = mix(docs, **options)
    taken = pieces.groupBy("doc_id", "turn").agg(F.max("word_to").alias("_words"), F.min(F.struct("word_from", "position"))["position"].alias("_position"))
    sizes = sizes.select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"))
    taken = taken.join(sizes, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("doc_id")
    # a turn always begins with a document's first word; what follows the last word taken is cut off
    indent = F.when(F.col("text").rlike(r"^[ \t-\r]"), 1).otherwise(0)
    rest = F.element_at(F.split("text", r"[ \t-\r]+", (F.col("_words") + 1 + indent).cast("int")), -1)
    head = F.col("text").substr(F.lit(1), F.length("text") - F.length(rest))
    mixed = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "text", F.when(F.col("_words") < F.col("_size"), head).otherwise(F.col("text")))
    return mixed.repartitionByRange("_position", "_id").sortWithinPartitions("_position", "_id").select(*docs.columns)
