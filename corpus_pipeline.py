"""From raw documents to a tokenised training mix, in five stages.

Every stage takes a session, the documents that its predecessor kept, and the
folder of the corpus tables, and returns a DataFrame. All but the last return the
columns of ``documents``. ``run`` writes each result to the shared checkpoint folder
before the next stage reads it, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, mixing, passages, quality, simhash
from ledgerflow.llm.queries import default_vocabulary, table
from ledgerflow.sinks.checkpoints import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; those without text stay."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    scored = quality.score_texts(docs, model)
    return scored.filter((F.col("score") >= 0.5) | (F.coalesce(F.length("text"), F.lit(0)) == 0)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Rows without an id can't be told apart, so all of them stay.
    """
    classes = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    first = docs.join(classes.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return first.select(*docs.columns).union(docs.filter(F.col("doc_id").isNull()))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of texts that an earlier document already has."""
    cleaned = passages.remove_repeats(docs)
    changed = F.size("removed") > 0
    counted = cleaned.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return counted.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and cut documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text of the mix, and whether they decode to that text."""
    vocabulary = default_vocabulary()
    decoded = bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "source", "text"), vocabulary), vocabulary)
    return decoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("simhash near-dedup", keep_one_of_each),
    ("substring dedup", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("bpe encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
