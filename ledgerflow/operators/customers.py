"""What customers buy: items that go together, and segments of similar buying behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import rules as R
from ledgerflow.functions.expressions import cast_all, parse_columns
from ledgerflow.sinks.checkpoints import materialize

PAIRS = parse_columns(
    "item_a string, item_b string, n_invoices bigint, confidence_ab double, confidence_ba double, lift double")
SEGMENTS = parse_columns("card_code string, recency_days int, invoices bigint, net_sales decimal(18,2), segment int")


def items_bought_together(fact: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of items that at least ``least`` invoices both contain.

    ``item_a`` sorts before ``item_b``. Confidence is the share of one item's
    invoices that also hold the other; lift compares the pair with what
    independent purchases would give. Items on fewer than ``least`` invoices
    can't be in a pair and are left out before invoices are joined with themselves.
    """
    baskets = materialize(fact.filter((F.col("doc_kind") == "invoice") & ~F.col("item_code").isin(R.BLANK, R.NULL_ITEM_TEXT))
                          .select("doc_entry", "item_code").distinct())
    invoices = baskets.agg(F.count_distinct("doc_entry")).first()[0]
    often = baskets.groupBy("item_code").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    kept = materialize(baskets.join(often, "item_code"))
    a, b = (kept.select("doc_entry", F.col("item_code").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = a.join(b, "doc_entry").filter("item_a < item_b").groupBy("item_a", "item_b", "n_a", "n_b").agg(
        F.count("*").alias("n_invoices")).filter(F.col("n_invoices") >= least)
    return cast_all(pairs.withColumns({
        "confidence_ab": F.col("n_invoices") / F.col("n_a"), "confidence_ba": F.col("n_invoices") / F.col("n_b"),
        "lift": F.col("n_invoices").cast("double") * invoices / (F.col("n_a").cast("double") * F.col("n_b"))}), PAIRS)


def buying_behaviour(lines: DataFrame) -> DataFrame:
    """Recency, invoices and net sales of every customer with a dated invoice, from sales lines."""
    invoice = F.col("doc_kind") == "invoice"
    per_customer = lines.filter("line_num IS NOT NULL").groupBy("card_code").agg(
        F.max(F.when(invoice, F.col("doc_date"))).alias("latest"),
        F.count_distinct(F.when(invoice, F.col("doc_entry"))).alias("invoices"),
        F.coalesce(F.sum("net_sales"), F.lit(0)).alias("net_sales")).filter("latest IS NOT NULL")
    newest = per_customer.agg(F.max("latest").alias("newest"))
    return per_customer.join(newest).withColumn("recency_days", F.datediff("newest", "latest")).drop("latest", "newest")


def customer_segments(lines: DataFrame, segments: int = 5, attempts: int = 5) -> DataFrame:
    """Customers in ``segments`` groups of similar recency, number of invoices and net sales.

    The measures (the last two as logarithms) are brought to one scale and grouped
    by k-means; the tightest of several ``attempts`` counts. Segment 1 has the
    highest average net sales. With fewer distinct customers there are fewer
    segments; no customers give no rows.
    """
    customers = materialize(buying_behaviour(lines).withColumns({
        "_recency": F.col("recency_days").cast("double"), "_invoices": F.log("invoices"),
        "_sales": F.log1p(F.greatest(F.col("net_sales").cast("double"), F.lit(0.0)))}))
    if customers.isEmpty():
        return cast_all(customers.withColumn("segment", F.lit(None)), SEGMENTS)
    scaling = Pipeline(stages=[VectorAssembler(inputCols=["_recency", "_invoices", "_sales"], outputCol="measures"),
                               StandardScaler(inputCol="measures", outputCol="features", withMean=True)])
    scaled = scaling.fit(customers).transform(customers)
    models = [KMeans(k=segments, seed=seed, maxIter=50).fit(scaled) for seed in range(attempts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    grouped = materialize(best.transform(scaled).select("card_code", "recency_days", "invoices", "net_sales", "prediction"))
    order = Window.orderBy(F.desc("average"), "prediction")
    ranked = grouped.groupBy("prediction").agg(F.avg("net_sales").alias("average")).withColumn("segment", F.row_number().over(order))
    return cast_all(grouped.join(ranked, "prediction"), SEGMENTS)
