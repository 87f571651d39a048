"""Row numbering, ranking, sorting and top-k.

:func:`number_rows` numbers rows inside groups without putting a group into one
task: rows are range-partitioned on (group, order), so a hot group is spread over
many partitions; a window numbers each partition's share of a group; and the rows
a group has in earlier partitions are added as an offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.numeric import nan_to_null
from stockyard.session import checkpoint_root


def number_rows(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str = "row_number",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... inside each group of ``partition_by`` in ``order_by`` order.

    Rows tied on every order column get consecutive numbers in either order. The
    range-partitioned rows are checkpointed, so that their numbers and the offsets
    come from the same partitions. Only a partition's first group can have rows in
    earlier partitions, so there is at most one offset per partition to broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in partition_by], *order_by)
                .withColumn("_part", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *partition_by).orderBy(*order_by)))

    before = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    keys = [f"_key{i}" for i in range(len(partition_by))]
    offsets = (ranged.groupBy("_part", *partition_by).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.sum("_n").over(before)).where("_before > 0")
               .select(F.col("_part").alias("_offset_part"), "_before",
                       *[F.col(c).alias(k) for c, k in zip(partition_by, keys)]))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, keys)],
                  F.col("_part") == F.col("_offset_part"))
    number = (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("int")
    return local.join(F.broadcast(offsets), same, "left").select(*df.columns, number.alias(name))


def number_both_ends(df: DataFrame, keys: list[str], order: str = "date") -> DataFrame:
    """Number each group's rows by ``order`` forwards (``row_asc``) and backwards (``row_desc``).

    ``row_desc`` = group size - ``row_asc`` + 1, with ties broken the same way,
    so the row numbered 1 backwards is the last row forwards.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_size")
    numbered = number_rows(df, keys, [F.col(order).asc_nulls_first()], name="row_asc")
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    joined = numbered.join(counts, on).drop(*[f"_k{i}" for i in range(len(keys))])
    return joined.withColumn("row_desc", (F.col("_size") - F.col("row_asc") + 1).cast("int")).drop("_size")


def rank_rows(df: DataFrame, keys: list[str], metric: str, tiebreak: list[str], name: str = "rank") -> DataFrame:
    """Number rows inside each group by ``metric`` (largest first, nulls last), then ``tiebreak``."""
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return number_rows(df, keys, order, name=name)


def rank_members(df: DataFrame, keys: list[str], member: str = "ticker", measure: str = "volume",
                 name: str = "rank") -> DataFrame:
    """Sum ``measure`` per member inside each group and rank members, largest total first.

    Ranking runs on the aggregate (one row per member and group), numbered with
    :func:`number_rows` so that even a group with very many members is split.
    """
    totals = df.groupBy(*keys, member).agg(F.sum(nan_to_null(measure)).alias(f"total_{measure}"))
    order = [F.col(f"total_{measure}").desc_nulls_last(), F.col(member).asc()]
    return number_rows(totals, keys, order, name=name)


def sort_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Global ascending sort by the keys."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def sort_by_group_metric(df: DataFrame, group: list[str], metric: str, rest: list[str]) -> DataFrame:
    """Group keys ascending, then the metric descending with nulls last, then the remaining keys."""
    return df.orderBy(*[F.col(g).asc() for g in group], F.col(metric).desc_nulls_last(),
                      *[F.col(r).asc() for r in rest])


def sort_by_metric(df: DataFrame, metric: str, rest: list[str]) -> DataFrame:
    """The metric descending with nulls last, then the remaining keys ascending."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(r).asc() for r in rest])


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Some ``n`` rows, in no particular order."""
    return df.limit(n)


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k and one small merge."""
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int = 1,
                  name: str = "rank") -> DataFrame:
    """The ``k`` best rows of each group, numbered in ``name``.

    Meant for groups of bounded size (members of a group); Spark turns the rank
    filter into a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
