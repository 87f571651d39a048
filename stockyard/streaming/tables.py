"""Tables kept in parts by period, whose parts are replaced in one step.

New parts are written to folders of their own. A small file below ``_versions`` then names the
folder of every period, and the one with the highest number is the table. A job that stops before this
file is in place leaves the table as it was, and running it again gives the same result. Readers see
whole versions only. Replaced folders stay, for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.session import checkpoint_root

_PERIOD = "_period"


def _files(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _current(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """Number of the table's version, 0 if there is none, and its folder for each period."""
    fs, make = _files(spark, path)
    if not fs.exists(make(f"{path}/_versions")):
        return 0, {}
    number = max((int(f.getPath().getName()) for f in fs.listStatus(make(f"{path}/_versions")) if f.getPath().getName().isdigit()), default=0)
    lines = spark.read.text(f"{path}/_versions/{number}").collect() if number else []  # one line per period
    return number, {int(period): folder for period, folder in (line.value.split(" ", 1) for line in lines)}


def _switch(spark: SparkSession, path: str, number: int, folders: dict[int, str]) -> None:
    """Make ``folders`` the version ``number`` of the table; fails if another job did so meanwhile."""
    fs, make = _files(spark, path)
    prepared, final = make(f"{path}/_versions/_{uuid.uuid4().hex}"), make(f"{path}/_versions/{number}")
    out = fs.create(prepared)
    out.write("".join(f"{period} {folder}\n" for period, folder in sorted(folders.items())).encode())
    out.close()
    if fs.exists(final) or not fs.rename(prepared, final):
        raise RuntimeError(f"version {number} of {path} was written by another job")


def _read(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in folders])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of the table, or an empty frame with ``schema`` if nothing was written yet."""
    return _read(spark, path, list(_current(spark, path)[1].values()), schema)


def rewrite_periods(spark: SparkSession, path: str, schema: T.StructType, period: str, changed: DataFrame,
                    merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the periods that occur in ``changed`` with ``merge(their stored rows, changed)``."""
    checkpoint_root(spark)
    touched = [r[0] for r in changed.select(period).distinct().collect()]  # bounded by the calendar
    if not touched:
        return
    number, folders = _current(spark, path)
    stored = _read(spark, path, [folders[p] for p in touched if p in folders], schema)
    folder = f"part-{uuid.uuid4().hex}"
    merged = merge(stored, changed).select(*[f.name for f in schema.fields])
    merged.withColumn(_PERIOD, F.col(period)).write.partitionBy(_PERIOD).parquet(f"{path}/{folder}")
    _switch(spark, path, number + 1, folders | {p: f"{folder}/{_PERIOD}={p}" for p in touched})
