"""Results do not depend on partitioning; catalog steps recreate, load and expose tables."""

from collections import Counter

import duckdb

from stockyard.plans import industry_reports, query_sql, queries, ticker_reports
from stockyard.plans.preparation import prepare_quotes, priced_listings
from stockyard.sources.tables import read_listings, read_prices


def rows(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_reports_ignore_partitioning(spark, small_folder):
    prices, listings = read_prices(spark, small_folder), read_listings(spark, small_folder)
    one = prepare_quotes(prices.coalesce(1), listings)
    many = prepare_quotes(prices.repartition(13), listings.repartition(3))
    for report in (ticker_reports.ticker_year_stats, industry_reports.industry_year_stats,
                   industry_reports.industry_year_returns, industry_reports.industry_year_peaks):
        assert rows(report(one)) == rows(report(many))


def test_gain_rank_split_by_range_matches_sql(spark, small_folder):
    got = industry_reports.daily_gain_rank(queries._quotes(spark, small_folder))
    con = duckdb.connect()
    for t in ["stock_prices", "stock_listings"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small_folder}/{t}.parquet'")
    expected = Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                       for r in con.sql(query_sql("daily_gain_rank")).fetchall())
    assert rows(got) == expected


def test_peek_recreates_and_loads_table(spark, small_folder, scratch):
    quotes = queries._quotes(spark, small_folder)
    first = ticker_reports.ticker_year_stats_peek(spark, quotes, f"{scratch}/q1", table="peek_quotes")
    assert first.count() == 10
    again = ticker_reports.ticker_year_stats_peek(spark, quotes, f"{scratch}/q2", table="peek_quotes")
    assert spark.table("peek_quotes").count() == quotes.count()
    full = {tuple(r) for r in ticker_reports.ticker_year_aggregates(quotes).collect()}
    assert {tuple(r) for r in again.collect()} <= full
    assert spark.sql("SELECT count(*) FROM ticker_year_stats").first()[0] == len(full)


def test_aggregating_before_the_join_changes_nothing(spark, small_folder):
    from tests_support import core_inputs
    for prices, listings in (core_inputs(spark), (read_prices(spark, small_folder), read_listings(spark, small_folder))):
        quotes = prepare_quotes(prices, listings)
        listed = priced_listings(prices, listings)
        assert rows(ticker_reports.ticker_year_stats(quotes)) == \
            rows(ticker_reports.ticker_year_stats_from_tables(prices, listings))
        for report in (industry_reports.industry_year_stats, industry_reports.industry_year_peaks,
                       industry_reports.industry_year_returns, industry_reports.industry_year_totals,
                       industry_reports.ticker_year_returns, industry_reports.industry_volume_ranking,
                       industry_reports.industry_report_comparison, industry_reports.top_yearly_gainers):
            assert rows(report(quotes)) == rows(report(prices, listed=listed))
