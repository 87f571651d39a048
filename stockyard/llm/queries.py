"""The operators applied to the tables of a data folder.

Each function takes (spark, folder) and returns one result table over all rows of
``documents``; hashes in the results stand for texts, spans or ids too long to list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import (
    decontamination,
    exact_dedup,
    hard_negatives,
    language_id,
    likelihood,
    line_dedup,
    near_duplicates as near,
    packing,
    personal_data,
    prefix_trie,
    quality,
    simhash,
    token_counts,
)
from stockyard.llm.list_digests import EMPTY, list_digests


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _in_fold(parts: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for testing, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == fold


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """The quality model learned from the labelled ones of ``docs`` outside the test fold."""
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    return quality.train(docs.filter(~_in_fold(4, 2)).select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds of ``labels``."""
    docs = read(spark, folder, "documents")
    scored = quality.score_quality(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", _in_fold(4, 2).alias("held_out"), "score", "predicted")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: strict findings by kind, their digest, and all spans."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.deduplicate(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word n-grams."""
    return near.near_duplicates(read(spark, folder, "documents"), words=3, percent=90)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after dropping those that many documents repeat."""
    kept = line_dedup.drop_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all documents."""
    docs = read(spark, folder, "documents")
    return likelihood.score_likelihood(docs, likelihood.train(docs))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and those items."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds of its labelled languages."""
    docs = read(spark, folder, "documents")
    model = language_id.train(docs.filter(~_in_fold(3, 1)))
    return language_id.identify(docs, model).select("doc_id", _in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in 3 bits at most."""
    found = simhash.similar_fingerprints(read(spark, folder, "documents"), words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of conversation beginnings, with a digest of the conversations that end at each node."""
    trie, ends = prefix_trie.prefix_trie(turns, conversations)

    def key(node: Column) -> Column:
        return F.unhex(F.concat(*[F.lpad(F.hex(node[part]), 16, "0") for part in ("depth", "a", "b")]))

    digests = list_digests(ends.select(key(F.col("node")).alias("group"), F.col("conv_id").alias("id")))
    return trie.withColumn("group", key(F.col("node"))).join(digests, "group", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.lit(EMPTY)).alias("ends_sha256"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 50, against all vectors."""
    return hard_negatives.hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"))
