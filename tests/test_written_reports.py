"""Reports keep their text whatever it holds: line breaks, tabs, quotes, empty labels."""

import datetime

import pytest

from stockyard import schemas
from stockyard.plans import csv_reports, queries
from stockyard.sources.files import read_csv, read_csv_by_header, write_csv

# Made-up names that plain text formats tend to lose.
NAMES = ["two\nlines", "return\rinside", "both\r\nof them", "tab\there", 'a "quote", and comma', "", " edges ", "\n", 'ends with "', "\\n"]


def test_csv_keeps_every_text(spark, scratch):
    rows = [(i, name) for i, name in enumerate([*NAMES, None])]
    table = spark.createDataFrame(rows, "id int, name string")
    write_csv(table.coalesce(1), f"{scratch}/t")
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch}/t", table.schema).collect()) == rows
    assert sorted(tuple(r) for r in read_csv_by_header(spark, f"{scratch}/t", table.schema, line_breaks=True).collect()) == rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder whose names and sectors are those of ``NAMES``."""
    root = str(tmp_path_factory.mktemp("tables"))
    day = datetime.date
    prices = [(f"T{i}", 10.0, 11.0 + i, 10.0, 9.0, 12.0, 5.0, day(2020, 1, d)) for i in range(len(NAMES)) for d in (2, 3)]
    listings = [(f"T{i}", "X", name, name, name) for i, name in enumerate(NAMES)]
    spark.createDataFrame(prices, schemas.PRICES).write.parquet(f"{root}/stock_prices.parquet")
    spark.createDataFrame(listings, schemas.LISTINGS).write.parquet(f"{root}/stock_listings.parquet")
    return root


@pytest.mark.parametrize("name", ["industry_year_stats", "industry_year_peaks", "industry_year_returns"])
def test_industry_reports(spark, folder, name):
    got = getattr(queries, name)(spark, folder).collect()
    assert sorted((r.sector, r.industry, r.ticker_max_volume) for r in got) == sorted((n, n, f"T{i}") for i, n in enumerate(NAMES))


def test_ticker_reports(spark, folder):
    names = {f"T{i}": n.replace(",", " ") for i, n in enumerate(NAMES)}
    assert {r.ticker: r["name"] for r in queries.ticker_year_stats(spark, folder).collect()} == names
    assert {r.ticker: r["name"] for r in queries.export_quotes_csv(spark, folder).collect()} == names
    lines = [r.line for r in queries.ticker_year_stats_lines(spark, folder).collect()]
    assert sorted(lines) == sorted(f"{t}\t{n}\t2020\t{v}\t9.0\t12.0\t5.0" for t, n, v in (
        (f"T{i}", names[f"T{i}"], 0.0) for i in range(len(NAMES))))


def test_csv_workflow(spark, folder, scratch):
    for table, columns in (("stock_prices", schemas.PRICES), ("stock_listings", schemas.LISTINGS)):
        write_csv(spark.read.parquet(f"{folder}/{table}.parquet"), f"{scratch}/{table}")
    got = csv_reports.reports_from_csv(spark, f"{scratch}/stock_prices", f"{scratch}/stock_listings", f"{scratch}/out", line_breaks=True)
    assert {r["name"] for r in got.where("report = 'ticker_year'").collect()} == {n.replace(",", " ") for n in NAMES}
