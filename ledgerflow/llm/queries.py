"""The corpus operators applied to whole tables of an extract folder.

Each function takes a session and a folder with the corpus tables (``documents``,
``labels``, ``pages``, ``embeddings``) and returns one row for each row of its table,
or for each answer. Texts and lists are summed up in digests, so results can be
compared without moving the corpus.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    alignment, bpe, embedding_dedup, kd_shards, language, manifest, mixing, nearest, pages, passages, quality, simhash, url_rules)

URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_vocabulary() -> Path:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, and in which slot it first stands."""
    pieces, documents = mixing.mix(table(spark, folder, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("word_to") - F.col("word_from")).alias("taken"), F.min("position").alias("position"))
    return documents.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the url rules let through, and the rule that decided."""
    return url_rules.filter_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of every third one are held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, table(spark, folder, "labels").filter(~quality.held_out()))
    return quality.score_texts(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shards of near-equal bytes in which documents of one language and source stand together."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "lang", "source", F.octet_length("text").alias("bytes"), F.crc32("text").alias("text_crc32"))
    ranked = kd_shards.with_rank(kd_shards.with_rank(docs, "lang", "lang_rank"), "source", "source_rank")
    dimensions = {c: F.col(f"{c}_rank") for c in ("lang", "source")}
    dealt = kd_shards.kd_shards(ranked, dimensions, F.coalesce("bytes", F.lit(0)) + 8, shards, "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                        F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier ones have, and where these stood."""
    return passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_text(table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of vectors linked by a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document over three-word shingles, and classes linked by two bits or fewer."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = default_vocabulary()
    encoded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return bpe.decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; every third document is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    net = language.fit(docs.filter(~quality.held_out()))
    return language.identify(docs.select("doc_id", "text"), net).select(
        "doc_id", quality.held_out().alias("held_out"), "lang_pred", "score")


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how usual its links are in the corpus."""
    vocabulary = default_vocabulary()
    aligned = alignment.align_texts(
        table(spark, folder, "documents").select("doc_id", "text"), vocabulary, vocabulary.with_name("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document against the dataset's root, after every fifth one by checksum lost its capitals."""
    docs = table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    recorded = manifest.row_digest(*fields, F.col("text"))
    proved = manifest.manifest(docs, "source", "doc_id", recorded, F.when(changed, manifest.row_digest(*fields, lowered)).otherwise(recorded))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
