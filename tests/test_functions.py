"""Column functions and first/last aggregates: plain decimals, rounding, percent change, dates."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from stockyard.functions.numeric import percent_change, round_to
from stockyard.functions.text import parse_date, plain_decimal

@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))),
                min_size=1, max_size=30))
def test_earliest_and_latest_match_brute_force(spark, rows):
    from stockyard.operators.aggregates import earliest, latest
    base = datetime.date(2000, 1, 1)
    data = [(base + datetime.timedelta(days=d), v) for d, v in rows]
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("v", T.DoubleType())])
    got = spark.createDataFrame(data, schema).agg(earliest("v", "d").alias("f"), latest("v", "d").alias("l")).first()
    present = [(d, v) for d, v in data if v is not None]
    if not present:
        assert got.f is None and got.l is None
        return
    assert got.f == min(present)[1]
    assert got.l == max(present)[1]


def test_plain_decimal(spark):
    values = [50.0, 233.67, 12345678.0, 1.2345678912e7, 0.0001, 1.5e-5, -12345678.5, 123456789012.25, 1e22, 0.001, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal("x")).collect()]
    assert got[:4] == ["50.0", "233.67", "12345678.0", "12345678.912"]
    assert got[4:6] == ["0.0001", "0.000015"]
    assert got[6] == "-12345678.5" and got[7] == "123456789012.25"
    assert got[8] == "10000000000000000000000.0" and got[9] == "0.001" and got[10] is None
    for text, v in zip(got[:-1], values[:-1]):
        assert "E" not in text and float(text) == v


def test_round_to_on_shortest_decimal(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,), (0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(round_to("x")).collect()] == [1.01, 2.68, -0.13, 0.13, None]


def test_percent_change_order_and_zero(spark):
    df = spark.createDataFrame([(8.0, 15.0), (0.0, 3.0), (None, 1.0), (3.0, None)], "a double, b double")
    got = [r[0] for r in df.select(percent_change("a", "b")).collect()]
    assert got == [(15.0 - 8.0) / 8.0 * 100, None, None, None]


def test_parse_date(spark):
    df = spark.createDataFrame([("2017-1-3",), ("2017-01-03",), ("2017/01/03",), ("2017-02-30",), ("17-01-03",),
                                ("2017-001-03",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [datetime.date(2017, 1, 3), datetime.date(2017, 1, 3), None, None, None, None, None]
