"""Schemas of the stock tables and reports.

``prices`` and ``listings`` are the two inputs, ``quotes`` their cleaned join that
every report reads. Column order of ``quotes`` is fixed: price columns first, then
the company labels.
"""

from pyspark.sql import types as T

PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

LISTINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TICKER_YEAR_STATS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("percent_change", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("avg_volume", T.DoubleType()),
])

DAILY_VOLUMES = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("rows", T.LongType()),
    T.StructField("year", T.IntegerType()),
])

INDUSTRY_REPORT = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("industry_percent_change", T.DoubleType()),
    T.StructField("ticker_max_change", T.StringType()),
    T.StructField("max_percent_change", T.DoubleType()),
    T.StructField("ticker_max_volume", T.StringType()),
    T.StructField("max_volume", T.DoubleType()),
])

PRICE_HEADER = "ticker,open,close,adj_close,low,high,volume,date"
LISTING_HEADER = "ticker,exchange,name,sector,industry"
LABELS = ["exchange", "name", "sector", "industry"]
GROUP = ["sector", "industry", "year"]
MISSING = "N/A"


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL column list, for ``CREATE TABLE`` and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
