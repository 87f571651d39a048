"""Catalog tables and views: typed tables that jobs recreate and load, and named queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockyard.schemas import ddl


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 fmt: str = "parquet") -> None:
    """Drop table ``name`` if it exists and create it empty with ``schema`` below ``location``.

    Dropping keeps the old files, so every creation uses a new folder there.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING {fmt} LOCATION '{location.rstrip('/')}/{uuid.uuid4().hex}'")


def load_table(df: DataFrame, name: str) -> None:
    """Append the rows of ``df`` to table ``name``, matching columns by position and type."""
    spark = df.sparkSession
    target = spark.table(name).schema
    df.selectExpr(*[f"CAST(`{a}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                    for a, f in zip(df.columns, target.fields)]).write.insertInto(name)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so later SQL can build on it; replaces an older view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
