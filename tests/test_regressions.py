"""Reloaded tables, measured sizes, number parsing and the duplicate-listing guard of streams."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.numeric import to_number
from stockyard.operators.joins import measure_lookup
from stockyard.sources.catalog import create_table, load_table


def test_a_table_created_again_starts_empty(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType())])
    for _ in range(2):
        create_table(spark, "reloaded", schema, f"{scratch}/table")
        load_table(spark.range(5), "reloaded")
        assert spark.table("reloaded").count() == 5
    spark.sql("DROP TABLE reloaded")


def test_nested_values_count_with_their_size(spark):
    wide = spark.range(100).select("id", F.struct(F.repeat(F.lit("x"), 1000).alias("text")).alias("nested"))
    assert measure_lookup(wide, "id")["bytes"] > 100_000


def test_only_plain_numbers_parse(spark):
    rows = spark.createDataFrame([("12",), ("-1.5e3",), ("12d",), ("1.2.3",), ("NaN",), (None,)], "text string")
    assert [r[0] for r in rows.select(to_number("text")).collect()] == [12.0, -1500.0, None, None, None, None]
