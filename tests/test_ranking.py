"""Skew-safe row numbering against a plain window, with a hot group spread over partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockyard.operators.ranking import number_rows


def test_number_rows_matches_window(spark):
    # one hot group with most rows, many small groups, null keys and ties
    df = spark.range(6000).select(
        F.when(F.col("id") < 4000, F.lit("hot")).when(F.col("id") % 50 == 0, F.lit(None))
        .otherwise((F.col("id") % 37).cast("string")).alias("g"),
        (F.col("id") % 113).cast("double").alias("metric"),
        F.col("id"))
    order = [F.col("metric").desc_nulls_last(), F.col("id").asc()]
    got = number_rows(df, ["g"], order, name="rn", num_partitions=9)
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("rn", F.row_number().over(w))
    a = sorted((r.g or "", r.id, r.rn) for r in got.collect())
    b = sorted((r.g or "", r.id, r.rn) for r in expected.collect())
    assert a == b


def test_number_rows_ties_take_consecutive_numbers(spark):
    df = spark.createDataFrame([("a", 1.0)] * 5 + [("a", 2.0)] * 3 + [("b", 1.0)], "g string, m double")
    got = number_rows(df, ["g"], [F.col("m").desc()], name="rn", num_partitions=3).collect()
    assert sorted(r.rn for r in got if r.g == "a") == list(range(1, 9))
    assert sorted(r.rn for r in got if r.g == "a" and r.m == 2.0) == [1, 2, 3]


def test_numbering_changes_no_value(spark):
    rows = [("hot", float("nan"), 9007199254740993), ("hot", None, None), ("hot", 1.0, 9007199254740991)] * 40
    df = spark.createDataFrame(rows, "g string, m double, big long")
    got = number_rows(df, ["g"], [F.col("m").asc(), F.col("big").asc()], name="rn", num_partitions=6).collect()
    assert sorted(r.rn for r in got) == list(range(1, 121))
    assert sorted((repr(r.m), repr(r.big)) for r in got) == sorted((repr(m), repr(big)) for _, m, big in rows)
