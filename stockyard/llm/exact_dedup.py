"""Exact deduplication of texts that stays balanced when one text has very many copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.id_joins import filter_by_id
from stockyard.llm.text_columns import ascii_lower, whole_text

SALTS = 64


def _digest(content: Column) -> Column:
    """SHA-256 that is never null: a join on it needs no null check, which would hash every text twice."""
    return F.coalesce(F.unhex(F.sha2(content, 256)), F.lit(b""))


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Groups of equal texts: text_sha256, keep_id and group_size.

    Copies are combined in three stages, each of which compares the full content:
    within every task before the shuffle, then per digest and salt, and then per
    digest over the salts' winners. A salt stands for a share of the input tasks,
    so a text with any number of copies reaches a reducer as at most one row per
    task of that share, and the last stage sees at most ``salts`` rows of it.
    """
    texts = docs.select("doc_id", ascii_lower(whole_text(F.col("text"))).alias("content")).select(
        "doc_id", "content", _digest(F.col("content")).alias("digest"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    salted = texts.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    merged = salted.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return merged.select("digest", "keep_id", "group_size")


def deduplicate(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Which text of each group of equal ones stays, for every row of ``docs`` (doc_id, text).

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The
    row with the largest doc_id stays. Returns doc_id, keep_id, group_size, kept and
    text_sha256 (of the lower-cased text). Rows that repeat a doc_id are each counted
    and share one decision. Digests only carry the decision back to the rows: should
    two contents ever share one, the job fails instead of merging them.
    """
    groups = duplicate_groups(docs, salts).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count("*").alias("contents"))
    checked = groups.select("digest", F.when(F.col("contents") == 1, F.col("keep_id")).otherwise(
        F.raise_error(F.lit("two different texts share a SHA-256 digest"))).alias("keep_id"), "group_size")
    rows = docs.select("doc_id", _digest(ascii_lower(whole_text(F.col("text")))).alias("digest"))
    return rows.join(checked, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns; rows without a doc_id stay too."""
    return filter_by_id(docs, deduplicate(docs, salts).filter("not kept"), "left_anti")
