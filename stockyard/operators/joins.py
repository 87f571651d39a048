"""Joins: existence filters, a validated many-to-one lookup and the leader join.

The lookup side is broadcast only after measuring it: one aggregate pass counts
its rows, checks key uniqueness and estimates its bytes. Beyond the limit the
join falls back to a shuffle join, where adaptive execution splits a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup side, in estimated bytes, that is shipped to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


class DuplicateKeyError(ValueError):
    """A lookup side that must be unique per key has repeated keys."""


def _keys(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def semi_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``; ``left`` rows stay as they are, repeats included.

    ``right`` is reduced to its distinct keys first, with map-side partial
    aggregation, so a large fact table contributes only its key set.
    """
    keys = _keys(on)
    return left.join(right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs nowhere in ``right`` (a null key never occurs)."""
    keys = _keys(on)
    return left.join(right.select(*keys).distinct(), keys, "left_anti")


def duplicate_keys(df: DataFrame, keys: str | list[str]) -> DataFrame:
    """Keys that occur more than once, with their number of rows in ``count``."""
    keys = _keys(keys)
    return df.groupBy(*keys).count().where(F.col("count") > 1)


# Bytes per value of fixed-width types; nested values count with the length of their JSON, others as 8.
_FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
                T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8}


def _row_bytes(df: DataFrame) -> Column:
    sizes = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.length(F.col(field.name)), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            nested = F.to_json(F.struct(F.col(field.name)), {"ignoreNullFields": "false"})
            sizes.append(F.length(nested) + F.lit(8))
        else:
            sizes.append(F.lit(_FIXED_WIDTH.get(type(field.dataType), 8)))
    return reduce(lambda a, b: a + b, sizes, F.lit(16)).cast("long")


def measure_lookup(dim: DataFrame, on: str | list[str]) -> dict[str, int]:
    """Rows, estimated bytes and the largest number of rows per non-null key of ``dim``."""
    keys = _keys(on)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = (dim.withColumn("_bytes", _row_bytes(dim))
               .groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_b"),
                    F.first(not_null).alias("_keyed")))
    row = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                      F.coalesce(F.sum("_b"), F.lit(0)).alias("bytes"),
                      F.coalesce(F.max(F.when(F.col("_keyed"), F.col("_n"))), F.lit(0))
                      .alias("max_per_key")).first()
    return {"rows": int(row["rows"]), "bytes": int(row["bytes"]), "max_per_key": int(row["max_per_key"])}


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | list[str], validate: bool = True,
                how: str = "inner", max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Many-to-one equi-join of ``fact`` with ``dim``; fails if a non-null key of ``dim`` repeats.

    Runs one small action on ``dim``. ``dim`` is broadcast when its measured size
    is within ``max_broadcast_bytes``; the fact side is then never shuffled.
    """
    keys = _keys(on)
    measured = measure_lookup(dim, keys)
    if validate and measured["max_per_key"] > 1:
        sample = [tuple(r) for r in duplicate_keys(dim.where(
            reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])), keys).limit(5).collect()]
        raise DuplicateKeyError(f"lookup keys {keys} are not unique, e.g. {sample}")
    side = F.broadcast(dim) if measured["bytes"] <= max_broadcast_bytes else dim
    return fact.join(side, keys, how)


def join_leaders(totals: DataFrame, gainers: DataFrame, traded: DataFrame,
                 keys: list[str], rank: str = "rank") -> DataFrame:
    """Join group totals with the rank-1 row of two rankings on the group keys (inner joins)."""
    first_gainer = gainers.where(F.col(rank) == 1).drop(rank)
    first_traded = traded.where(F.col(rank) == 1).drop(rank)
    return totals.join(first_gainer, keys).join(first_traded, keys)
