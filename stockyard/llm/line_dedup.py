"""Removal of lines that repeat across many documents.

A :class:`LineIndex` remembers line keys in sorted runs on shared storage. Documents
arrive in batches, later ones first. A merge anti-join of a batch with the runs finds
the lines not met before; the batch's last document becomes their keeper. Lines met
before only add to a count. When a level holds several runs they are merged into one
run of the next level, so a key is rewritten once per level, not once per batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text_columns import ascii_lower, whole_text
from stockyard.session import scratch_path

BATCHES = 4
_KEY = ["key_a", "key_b"]
_SPACE = " \t\n\x0b\f\r"


def _trimmed(line: Column) -> Column:
    """``line`` without white space at its ends. Few lines have any, and ``btrim`` is slow on the others."""
    ends = [F.substring(line, at, 1).isin(*_SPACE) for at in (1, -1)]
    return F.when(ends[0] | ends[1], F.btrim(line, F.lit(_SPACE))).otherwise(line)


def long_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """Position and 128-bit key of every line whose trimmed text has ``least_length`` characters or more."""
    lines = docs.select("doc_id", F.posexplode(F.split(whole_text(F.col("text")), "\n")).alias("position", "line"))
    # A line is never shorter than its trimmed text, so most short lines need no trimming.
    trimmed = lines.filter(F.length("line") >= least_length).select("doc_id", "position", _trimmed(F.col("line")).alias("line"))
    keyed = trimmed.filter(F.length("line") >= least_length).select("doc_id", "position", ascii_lower(F.col("line")).alias("key"))
    return keyed.select("doc_id", "position", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"))


class LineIndex:
    """Line keys with their number of documents and keeper, in levelled sorted runs."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.folder = scratch_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        rows.repartition(*_KEY).sortWithinPartitions(*_KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def rows(self) -> DataFrame | None:
        """All rows of all runs: keys, documents, and a keeper in the row that met the key first."""
        paths = [path for level in self.levels for path in level]
        return reduce(DataFrame.union, map(self.spark.read.parquet, paths)) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch whose documents all precede those of earlier batches."""
        found = lines.groupBy(*_KEY).agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        earlier = self.rows()
        if earlier is not None:
            found = found.checkpoint()
            kept = earlier.filter("keeper is not null").select(*_KEY)
            new = found.join(kept, _KEY, "left_anti")
            known = found.join(kept, _KEY, "left_semi").withColumn("keeper", F.lit(None).cast(found.schema["keeper"].dataType))
            found = new.union(known)
        self._write(found, 0)
        self._compact()

    def _compact(self) -> None:
        level = 0
        while level < len(self.levels):
            runs = self.levels[level]
            if len(runs) >= self.fanout:
                merged = reduce(DataFrame.union, map(self.spark.read.parquet, runs))
                self.levels[level] = []
                self._write(_merge(merged), level + 1)
            level += 1

    def repeated(self, documents: int) -> DataFrame:
        """Keys found in at least ``documents`` documents, with their keeper."""
        return _merge(self.rows()).filter(F.col("documents") >= documents).select(*_KEY, "keeper")


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


def index_lines(docs: DataFrame, least_length: int, batches: int = BATCHES) -> LineIndex:
    """Feed all of ``docs`` into a new index, in ``batches`` ranges of doc_id from the last to the first."""
    index = LineIndex(docs.sparkSession)
    known = docs.filter(F.col("doc_id").isNotNull())
    edges = known.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000).alias("edges")).first()
    cuts = sorted(set(edges.edges or []))
    for low, high in reversed(list(zip([None, *cuts], [*cuts, None], strict=True))):
        batch = known
        if low is not None:
            batch = batch.filter(F.col("doc_id") > low)
        if high is not None:
            batch = batch.filter(F.col("doc_id") <= high)
        index.add(long_lines(batch, least_length))
    return index


def _kept_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``, by joining the slices between them."""
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(dropped)),
        lambda i: F.slice(lines, F.get(edges, i) + 2, F.get(edges, i + 1) - F.get(edges, i) - 1)))


def drop_repeated_lines(docs: DataFrame, least_length: int = 40, documents: int = 5, batches: int = BATCHES) -> DataFrame:
    """Drop lines that stand in many documents of ``docs`` (doc_id, text), keeping one document's.

    Lines are compared trimmed and with A-Z lower-cased. One of ``least_length``
    characters or more that is found in at least ``documents`` documents stays only in
    the document with the largest doc_id that has it, there as often as it occurs.
    Returns doc_id, n_lines (before dropping), n_dropped and text (the lines that stay).
    Null and empty texts are one empty line. Rows without a doc_id keep all lines; rows
    that share one count as one document and lose the same line positions.
    """
    repeated = index_lines(docs, least_length, batches).repeated(documents)
    dropped = long_lines(docs, least_length).join(repeated, _KEY).filter("doc_id != keeper").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("position")).alias("dropped"))
    lines = docs.select("doc_id", F.split(whole_text(F.col("text")), "\n").alias("lines"))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(_kept_lines(F.col("lines"), F.col("dropped")))
    return lines.join(dropped, "doc_id", "left").select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("text"))
