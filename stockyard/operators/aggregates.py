"""Aggregates over groups of daily rows.

Expression builders (``earliest``, ``latest``, ``leader_struct``) let the workloads
compute several statistics in one ``groupBy().agg()`` pass; the operator functions
wrap them for single use. Every aggregate here is decomposable, so Spark runs a
partial aggregate before the shuffle and a hot key (one ticker with a large share
of all rows) is reduced on the map side instead of landing in one task. First
and last by date take the minimum and maximum of ``(day, value)`` structs; Spark
aggregates those by sorting each partition on the group key, which measured
faster than any exact fixed-width encoding of the pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.numeric import nan_to_null, percent_change


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def earliest(value: Column | str, day: Column | str) -> Column:
    """The non-null value on the earliest day that has one; the smallest on a tied day.

    ``min`` over ``(day, value)`` pairs gives a total order, so the result never
    depends on row order; rows without a value or day do not take part.
    """
    value, day = _col(value), _col(day)
    pair = F.when(value.isNotNull() & day.isNotNull(), F.struct(day.alias("d"), value.alias("v")))
    return F.min(pair).getField("v")


def latest(value: Column | str, day: Column | str) -> Column:
    """The non-null value on the latest day that has one; the largest on a tied day."""
    value, day = _col(value), _col(day)
    pair = F.when(value.isNotNull() & day.isNotNull(), F.struct(day.alias("d"), value.alias("v")))
    return F.max(pair).getField("v")


def first_day(value: Column | str, day: Column | str) -> Column:
    """Earliest day on which ``value`` is not null."""
    return F.min(F.when(_col(value).isNotNull(), _col(day)))


def last_day(value: Column | str, day: Column | str) -> Column:
    """Latest day on which ``value`` is not null."""
    return F.max(F.when(_col(value).isNotNull(), _col(day)))


def leader_struct(label: Column | str, metric: Column | str) -> Column:
    """Aggregate picking the label with the largest non-null metric; ties go to the smallest label.

    Returns a struct ``(neg, label)``; read it with :func:`leader_label` and
    :func:`leader_value`. Null when every metric is null.
    """
    label, metric = _col(label), _col(metric)
    return F.min(F.when(metric.isNotNull(), F.struct((-metric).alias("neg"), label.alias("label"))))


def leader_label(s: Column | str) -> Column:
    return _col(s).getField("label")


def leader_value(s: Column | str) -> Column:
    return -_col(s).getField("neg")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (BIGINT) and ``columns`` (INT)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("int"))


def price_range(df: DataFrame, keys: list[str], low: str = "low", high: str = "high") -> DataFrame:
    """Lowest non-null low and highest non-null high per group."""
    return df.groupBy(*keys).agg(F.min(nan_to_null(low)).alias("min_price"),
                                 F.max(nan_to_null(high)).alias("max_price"))


def mean_volume(df: DataFrame, keys: list[str], volume: str = "volume") -> DataFrame:
    """Mean of the non-null volumes per group; repeated rows count each time."""
    return df.groupBy(*keys).agg(F.avg(nan_to_null(volume)).alias("avg_volume"))


def first_last(df: DataFrame, keys: list[str], order: str = "date", value: str = "close") -> DataFrame:
    """Per group: the first and last non-null ``value`` by ``order`` and the days they fall on.

    On a tied day the first is the smallest value and the last the largest.
    """
    v = nan_to_null(value)
    return df.groupBy(*keys).agg(
        first_day(v, order).alias(f"first_{order}"),
        earliest(v, order).alias(f"first_{value}"),
        last_day(v, order).alias(f"last_{order}"),
        latest(v, order).alias(f"last_{value}"),
    )


def group_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: row count, sums of open, close and volume, largest daily change and volume."""
    o, c, v = nan_to_null("open"), nan_to_null("close"), nan_to_null("volume")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(o).alias("sum_open"),
        F.sum(c).alias("sum_close"),
        F.sum(v).alias("sum_volume"),
        F.max(percent_change(o, c)).alias("max_percent_change"),
        F.max(v).alias("max_volume"),
    )


def member_volume(df: DataFrame, keys: list[str], member: str = "ticker") -> DataFrame:
    """Total non-null volume of each member (ticker) inside each group."""
    return df.groupBy(*keys, member).agg(F.sum(nan_to_null("volume")).alias("total_volume"))


def period_open_close(df: DataFrame, keys: list[str], member: str = "ticker",
                      order: str = "date") -> DataFrame:
    """Per member inside each group: first open, last close, the change between them, total volume."""
    o, c = nan_to_null("open"), nan_to_null("close")
    out = df.groupBy(*keys, member).agg(
        earliest(o, order).alias("first_open"),
        latest(c, order).alias("last_close"),
        F.sum(nan_to_null("volume")).alias("total_volume"),
    )
    return out.withColumn("percent_change", percent_change("first_open", "last_close"))


def conditional_max(df: DataFrame, keys: list[str], value: str, conditions: dict[str, Column]) -> DataFrame:
    """One column per named condition: the largest ``value`` among the rows meeting it."""
    return df.groupBy(*keys).agg(*[F.max(F.when(cond, F.col(value))).alias(name)
                                   for name, cond in conditions.items()])


def group_label(df: DataFrame, keys: list[str], order: str, label: str) -> DataFrame:
    """One representative ``label`` per group: the one on the smallest ``order``, then smallest label."""
    pick = F.min(F.when(F.col(label).isNotNull(), F.struct(F.col(order).alias("o"), F.col(label).alias("l"))))
    return df.groupBy(*keys).agg(pick.getField("l").alias(label))


def arg_max(df: DataFrame, keys: list[str], metric: str, label: str) -> DataFrame:
    """The label with the largest non-null metric per group and that metric; ties to the smallest label."""
    best = leader_struct(label, nan_to_null(metric))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, leader_label("_best").alias(label), leader_value("_best").alias(metric)))


def roll_up_members(members: DataFrame, keys: list[str]) -> DataFrame:
    """Second-level aggregate of per-member rows: sums of first opens, last closes and volumes."""
    return members.groupBy(*keys).agg(
        F.sum("first_open").alias("sum_first_open"),
        F.sum("last_close").alias("sum_last_close"),
        F.sum("total_volume").alias("sum_volume"),
    )


def nest_history(df: DataFrame, keys: list[str], order: str, fields: list[str],
                 name: str = "history") -> DataFrame:
    """One row per key holding an array of ``(order, *fields)`` structs sorted by ``order``.

    The array grows with the number of distinct ``order`` values per key (years
    per ticker), not with the number of daily rows.
    """
    elem = F.struct(F.col(order), *[F.col(f) for f in fields])
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(elem)).alias(name))


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the one with the largest ``order`` tuple (the latest arrival).

    A decomposable ``max`` over a struct, so repeated keys are collapsed map-side.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.max(F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in others]).alias("_row")))
    return (df.groupBy(*keys).agg(packed.alias("_last"))
            .select(*keys, *[F.col("_last._row").getField(c).alias(c) for c in others])
            .select(*df.columns))
