"""As-of joins: the value that was current, or known, at a given moment."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(requests: DataFrame, versions: DataFrame, keys: list[str], time: str, values: list[str]) -> DataFrame:
    """``requests`` with the ``values`` of the latest of ``versions`` of their keys whose ``time`` isn't later.

    Both sides are merged in one sorted pass per combination of keys, so neither is
    compared with the other row by row. Null values, or no such version, give nulls.
    Versions must be unique per keys and time.
    """
    asked = requests.select(*keys, time, F.lit(1).alias("_side"), F.lit(None).cast(
        versions.select(F.struct(*values)).schema[0].dataType).alias("_version"), F.struct(*requests.columns).alias("_request"))
    known = versions.select(*keys, time, F.lit(0).alias("_side"), F.struct(*values).alias("_version"), F.lit(None).cast(
        requests.select(F.struct(*requests.columns)).schema[0].dataType).alias("_request"))
    so_far = Window.partitionBy(*keys).orderBy(time, "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.union(asked).withColumn("_latest", F.last("_version", ignorenulls=True).over(so_far))
    return merged.where("_side = 1").select("_request.*", *[F.col(f"_latest.{v}").alias(v) for v in values])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each asking row with the latest earlier day known to it; rows come sorted by key, slice, day and arrival.

    ``days`` and ``since`` hold the days so far that no later day was known before, so both ascend.
    """
    group = day = first = None
    days: list[int] = []
    since: list[int] = []
    for batch in batches:
        rows = zip(batch.column("key").to_pylist(), batch.column("slice").to_pylist(),
                   batch.column("at").cast(pa.int32()).to_pylist(), batch.column("known").cast(pa.int64()).to_pylist(), strict=True)
        found: list[int | None] = []
        for key, part, at, known in rows:
            if (key, part) != group:
                group, day, days, since = (key, part), None, [], []
            if at != day:
                if day is not None:
                    while since and since[-1] >= first:
                        since.pop()
                        days.pop()
                    since.append(first)
                    days.append(day)
                day, first = at, known
            place = bisect_right(since, known)
            found.append(days[place - 1] if place else None)
        previous = pa.array(found, pa.int32()).cast(pa.date32())
        answered = pa.RecordBatch.from_arrays([batch.column(c) for c in ("key", "at", "known")] + [previous],
                                              names=["key", "at", "known", "previous"])
        yield answered.filter(batch.column("asks"))


def latest_known_before(events: DataFrame, key: str, at: str, known: str, name: str = "previous") -> DataFrame:
    """For each distinct (key, day ``at``, arrival ``known``): the latest earlier day of the key that had arrived by then.

    ``at`` is a date, ``known`` a timestamp. History is walked in order, one calendar year
    of a key at a time, so a key with many rows is spread over tasks. Of earlier years each
    walk gets only the days that can still be an answer: those that arrived before all
    later days of their year.
    """
    rows = events.select(F.col(key).alias("key"), F.year(at).alias("slice"), F.col(at).alias("at"), F.col(known).alias("known")).distinct()
    later = Window.partitionBy("key", "slice").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    edges = (rows.groupBy("key", "slice", "at").agg(F.min("known").alias("known"))
             .withColumn("sooner", F.min("known").over(later)).where("sooner is null or known < sooner"))
    years = rows.select("key", F.col("slice").alias("year")).distinct()
    carried = edges.join(years, "key").where("year > slice").select(
        "key", F.col("year").alias("slice"), "at", "known", F.lit(False).alias("asks"))
    walked = rows.withColumn("asks", F.lit(True)).unionByName(carried).repartition("key", "slice").sortWithinPartitions(
        "key", "slice", "at", "known").mapInArrow(_walk, f"key {events.schema[key].dataType.simpleString()}, at date, known timestamp, previous date")
    return walked.select(F.col("key").alias(key), F.col("at").alias(at), F.col("known").alias(known), F.col("previous").alias(name))
