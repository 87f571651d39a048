"""Samples by ticker and year, and the CSV workflow with its zero-base rule."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators.ranking import number_rows
from stockyard.operators.sampling import sample_rank
from stockyard.plans import csv_reports, industry_reports, price_history
from stockyard.plans.augmentation import with_identity
from stockyard.sources.files import write_csv
from stockyard.sources.tables import read_prices

D = datetime.date


def test_sample_keeps_every_group_and_ignores_layout(spark, small_folder):
    prices = read_prices(spark, small_folder)
    got = Counter(tuple(r) for r in price_history.sample_prices_by_ticker_year(prices.repartition(7)).collect())
    again = Counter(tuple(r) for r in price_history.sample_prices_by_ticker_year(prices.coalesce(1)).collect())
    everything = Counter(tuple(r) for r in prices.collect())
    assert got == again and got <= everything

    def groups(rows):
        sizes = Counter()
        for row, copies in rows.items():
            sizes[row[0], row[7] and row[7].year] += copies
        return sizes
    assert groups(got) == {key: math.ceil(n / 10) for key, n in groups(everything).items()}


@pytest.mark.parametrize("one_in", [1, 3, 10])
def test_sample_draws_the_lowest_ranks_and_numbers_few_rows(spark, monkeypatch, one_in):
    numbered = []

    def counted(rows, *args, **named):
        numbered.append(rows.count())
        return number_rows(rows, *args, **named)

    monkeypatch.setattr(price_history, "number_rows", counted)
    # one large group, one of equal rows, many of one to nine rows, and rows without a ticker, a date or both
    prices = spark.range(4000).selectExpr(
        "case when id < 3000 then 'BIG' when id < 3400 then 'SAME' when id < 3900 then concat('T', int(sqrt(id * 20))) end ticker",
        "if(id between 3000 and 3399, 1D, double(id)) open", "double('NaN') close", "1D adj_close", "1D low", "2D high",
        "double(null) volume", "if(id % 50 = 7 and id >= 3400, null, date'2020-02-03') date")
    got = Counter(map(str, price_history.sample_prices_by_ticker_year(prices, one_in, 5).collect()))

    groups = Window.partitionBy("ticker", F.year("date"))
    rank = sample_rank(5, ["hash_a", "hash_b", "copy"])
    lowest = with_identity(prices).select("*", F.row_number().over(groups.orderBy(rank)).alias("n"), F.count("*").over(groups).alias("size"))
    assert got == Counter(map(str, lowest.where(F.col("n") <= F.ceil(F.col("size") / one_in)).select(prices.columns).collect()))
    assert numbered[0] <= 4000 * min(1, 2 / one_in + 0.1)


def test_csv_workflow_reads_by_header_and_reports_zero_for_a_zero_base(spark, scratch):
    prices = spark.createDataFrame(
        [("A", 0.0, 0.0, 1.0, 1.0, 2.0, 5.0, D(2020, 1, 2)), ("A", 0.0, 4.0, 1.0, 1.0, 2.0, 5.0, D(2020, 1, 3)),
         ("B", 0.0, None, 1.0, 1.0, 2.0, None, D(2020, 1, 3))], schemas.PRICES)
    listings = spark.createDataFrame([("A", "X", 'One, "two"', "S", "I"), ("B", "X", "", None, "J")], schemas.LISTINGS)
    write_csv(prices.select(*reversed(prices.columns)), f"{scratch}/prices")
    write_csv(listings, f"{scratch}/listings")
    paths = f"{scratch}/prices", f"{scratch}/listings", f"{scratch}/out"
    got = {(r.report, r.ticker, r.industry): r for r in csv_reports.reports_from_csv(spark, *paths).collect()}
    assert len(got) == 4
    stats = got["ticker_year", "A", None]
    assert (stats.name, stats.percent_change, stats.avg_volume) == ('One  "two"', 0.0, 5.0)
    assert got["ticker_year", "B", None].percent_change is None and got["ticker_year", "B", None].name == ""
    assert (got["industry_year", None, "I"].industry_percent_change, got["industry_year", None, "I"].max_percent_change) == (0, 0)
    assert got["industry_year", None, "J"].ticker_max_change is None
    with pytest.raises(Exception, match="exist"):
        csv_reports.reports_from_csv(spark, *paths)


@pytest.mark.parametrize("report", [industry_reports.industry_year_stats, industry_reports.industry_year_peaks,
                                    industry_reports.industry_year_returns])
def test_zero_base_of_an_industry(spark, report):
    rows = [("T", 0.0, 5.0, 1.0, 2.0, 3.0, D(2020, 1, 2), "X", "N", "S", "I")]
    quotes = spark.createDataFrame(rows, schemas.QUOTES)
    assert report(quotes).first().industry_percent_change is None
    assert report(quotes, on_zero="zero").first().industry_percent_change == 0
    with pytest.raises(Exception, match="zero base"):
        report(quotes, on_zero="error").collect()
