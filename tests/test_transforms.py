"""Small column and group helpers."""

from pyspark.sql import functions as F

from stockyard.functions.text import split_fields
from stockyard.operators.aggregates import mean_volume, price_range
from stockyard.operators.transforms import project, scale_columns, union_all


def test_columns_and_unions(spark):
    table = spark.createDataFrame([(1, 2.0), (2, None)], "a int, x double")
    assert project(table, "a", twice=F.col("a") * 2).columns == ["a", "twice"] and project(table).columns == ["a", "x"]
    assert [r.x for r in scale_columns(table, ["x"], 1.5).collect()] == [3.0, None]
    both = union_all(table, table.select("x", "a"), table)
    assert sorted(r.a for r in both.collect()) == [1, 1, 1, 2, 2, 2]


def test_group_measures_skip_missing_values(spark):
    nan = float("nan")
    rows = [("A", 3.0, 5.0, 10.0), ("A", nan, 9.0, 10.0), ("A", 1.0, nan, None), ("A", None, None, 40.0), ("B", None, nan, nan)]
    table = spark.createDataFrame(rows, "ticker string, low double, high double, volume double")
    assert {tuple(r) for r in price_range(table, ["ticker"]).collect()} == {("A", 1.0, 9.0), ("B", None, None)}
    assert {tuple(r) for r in mean_volume(table, ["ticker"]).collect()} == {("A", 20.0), ("B", None)}


def test_fields_by_position(spark):
    lines = spark.createDataFrame([(" a|b.c|\r",), ("a",), ("",)], "line string")
    got = [tuple(r[0]) for r in lines.select(split_fields("line", "|", ["x", "y", "z"])).collect()]
    assert got == [("a", "b.c", ""), ("a", None, None), ("", None, None)]
