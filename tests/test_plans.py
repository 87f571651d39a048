"""Plan checks: one scan of the prices, pruned columns, hash aggregation, no Python in the reports."""

import pytest

from stockyard.plans import augmentation, industry_reports, ticker_reports
from stockyard.plans.preparation import prepare_quotes
from stockyard.sources.tables import read_listings, read_prices


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def quotes(spark, small_folder):
    return prepare_quotes(read_prices(spark, small_folder), read_listings(spark, small_folder))


@pytest.mark.parametrize("report", [ticker_reports.ticker_year_stats, industry_reports.industry_year_stats,
                                    industry_reports.industry_year_peaks, industry_reports.industry_year_returns])
def test_reports_scan_prices_once_without_python(quotes, report):
    plan = plan_text(report(quotes))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("stock_prices.parquet") == 1  # the listing side comes from its checkpoint


def test_ticker_year_stats_partial_aggregation_and_pruned_scan(quotes):
    df = ticker_reports.ticker_year_stats(quotes)
    plan = plan_text(df)
    assert "partial_min" in plan and "partial_avg" in plan
    assert "BroadcastHashJoin" in plan
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "close#" in line]
    assert scans and all("adj_close" not in line and "open#" not in line for line in scans)


def test_samples_are_drawn_from_quotes_prepared_once(spark, small_folder):
    quotes = augmentation.quotes_with_identity(spark, small_folder)
    drawn = augmentation.augment_quotes(quotes, (50, 100))
    assert "parquet" not in drawn._jdf.queryExecution().executedPlan().toString()
    assert drawn.count() == 2 * quotes.count() + 150
