"""Each query with stated SQL returns the same rows as that SQL run by DuckDB on the same tables."""

import datetime
import decimal
import math
from collections import Counter

import duckdb
import pytest

from stockyard.plans import queries, query_sql, query_sql_names

TABLES = ["stock_prices", "stock_listings", "price_lines", "listing_lines"]
LIBRARY_QUERIES = [n for n in query_sql_names() if hasattr(queries, n)]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(small_folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small_folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_its_sql(spark, duck, small_folder, name):
    df = getattr(queries, name)(spark, small_folder)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    rel = duck.sql(query_sql(name))
    expected = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    assert df.columns == rel.columns
    assert Counter(got) == Counter(expected)


def test_report_order(spark, small_folder):
    stats = queries.ticker_year_stats(spark, small_folder).collect()
    assert [(r.ticker, r.year) for r in stats] == sorted((r.ticker, r.year) for r in stats)
    report = queries.industry_year_stats(spark, small_folder).collect()
    key = [(r.sector, -(r.industry_percent_change if r.industry_percent_change is not None else -math.inf),
            r.industry, r.year) for r in report]
    assert key == sorted(key)
