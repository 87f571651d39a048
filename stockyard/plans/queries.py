"""Named queries over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the stock tables as parquet (``stock_prices``, ``stock_listings``,
``price_lines``, ``listing_lines``). Queries that must write (CSV exports,
catalog tables, merged tables) write below a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators.ranking import sort_by_group_metric, sort_by_keys, sort_by_metric
from stockyard.plans import approximate, augmentation, industry_reports, ingestion, modeling, preparation
from stockyard.plans import deliveries, overviews, price_history, price_patterns, ticker_reports
from stockyard.session import checkpoint_root, scratch_path
from stockyard.sources import landed
from stockyard.sources.files import read_csv, write_csv, write_text
from stockyard.sources.tables import read_listing_lines, read_listings, read_price_lines, read_prices

# Sizes, seeds and factor of the two enlarged datasets for scaling runs.
AUGMENT_SIZES = (200_000, 400_000)
# Rows of the registered single sample, and of the samples behind the reports on enlarged data.
SAMPLE_SIZE = 1_000
TRIAL_SIZES = (500, 1_000)
AUGMENT_SEEDS = (1, 2)
AUGMENT_FACTOR = 1.1


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_prices(spark, folder), read_listings(spark, folder)


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.prepare_quotes(*_inputs(spark, folder))


def _priced(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Prices and the validated listing of every priced ticker, for reports that aggregate first."""
    prices, listings = _inputs(spark, folder)
    return prices, preparation.priced_listings(prices, listings)


def _lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_price_lines(spark, folder), read_listing_lines(spark, folder)


def _ticker_years(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-year statistics, computed once for jobs that read them repeatedly."""
    checkpoint_root(spark)
    return ticker_reports.ticker_year_aggregates_from_tables(*_inputs(spark, folder)).checkpoint()


def _written_csv(report: DataFrame, path: str) -> DataFrame:
    """Write a report as CSV with a header, in its order, and read the files back."""
    write_csv(report, path)
    return read_csv(report.sparkSession, path, report.schema)


def _written_text(report: DataFrame, path: str) -> DataFrame:
    """Write a report as text lines, in its order, and return its rows.

    Lines can't tell an empty label from a missing one, or a tab in a name from a separator, so the
    rows come from what was written, not from reading it.
    """
    checkpoint_root(report.sparkSession)
    report = report.checkpoint()
    write_text(report, path)
    return report


def _by_sector(report: DataFrame) -> DataFrame:
    """Rows in the order of the industry reports."""
    return sort_by_group_metric(report, ["sector"], "industry_percent_change", ["industry", "year"])


def listings_with_prices(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.listings_with_prices(*_inputs(spark, folder))


def companies_without_prices(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.companies_without_prices(*_inputs(spark, folder))


def unlisted_price_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.unlisted_price_tickers(*_inputs(spark, folder))


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.duplicate_listings(*_inputs(spark, folder))


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.clean_listings(*_inputs(spark, folder))


def duplicate_price_dates(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.duplicate_price_dates(read_prices(spark, folder))


def prepare_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quotes table and read it back."""
    path = scratch_path(spark, "quotes")
    _quotes(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def quotes_shape(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.quotes_shape(_quotes(spark, folder))


def quotes_preview(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.quotes_preview(_quotes(spark, folder))


def export_quotes_csv(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.export_quotes_csv(_quotes(spark, folder), scratch_path(spark, "quotes-csv"))


def ticker_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    stats = ticker_reports.ticker_year_stats_from_tables(*_inputs(spark, folder))
    return sort_by_keys(_written_csv(stats, scratch_path(spark, "ticker-year-stats")), ["ticker", "year"])


def ticker_year_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return ticker_reports.ticker_year_endpoints(prices, listed)


def ticker_yearly_history(spark: SparkSession, folder: str) -> DataFrame:
    return ticker_reports.ticker_yearly_history(ticker_reports.ticker_year_aggregates_from_tables(
        *_inputs(spark, folder)))


def ticker_year_stats_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = ticker_reports.ticker_year_stats_lines(ticker_reports.ticker_year_aggregates_from_tables(*_inputs(spark, folder)))
    return _written_text(lines, scratch_path(spark, "ticker-year-lines"))


def ticker_year_stats_peek(spark: SparkSession, folder: str) -> DataFrame:
    return ticker_reports.ticker_year_stats_peek(spark, _quotes(spark, folder), scratch_path(spark, "quotes-table"))


def industry_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return _by_sector(_written_csv(industry_reports.industry_year_stats(prices, listed),
                                   scratch_path(spark, "industry-year-stats")))


def industry_year_top10(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return industry_reports.industry_year_top10(prices, listed=listed)


def industry_year_peaks(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return _by_sector(_written_csv(industry_reports.industry_year_peaks(prices, listed),
                                   scratch_path(spark, "industry-year-peaks")))


def industry_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    report = _written_text(industry_reports.industry_year_returns(prices, listed), scratch_path(spark, "industry-year-returns"))
    return sort_by_metric(report, "industry_percent_change", schemas.GROUP)


def industry_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return industry_reports.industry_year_totals(prices, listed)


def daily_price_change(spark: SparkSession, folder: str) -> DataFrame:
    return industry_reports.daily_price_change(_quotes(spark, folder))


def daily_gain_rank(spark: SparkSession, folder: str) -> DataFrame:
    return industry_reports.daily_gain_rank(_quotes(spark, folder))


def ticker_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return industry_reports.ticker_year_returns(prices, listed)


def industry_volume_ranking(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return industry_reports.industry_volume_ranking(prices, listed)


def industry_report_comparison(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return industry_reports.industry_report_comparison(prices, listed)


def top_yearly_gainers(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return industry_reports.top_yearly_gainers(prices, k=1, listed=listed)


def sample_quotes(spark: SparkSession, folder: str) -> DataFrame:
    quotes = augmentation.quotes_with_identity(spark, folder)
    return augmentation.sample_quotes(quotes, SAMPLE_SIZE, AUGMENT_SEEDS[0])


def sample_quotes_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    quotes = augmentation.quotes_with_identity(spark, folder)
    return augmentation.sample_quotes_disjoint(quotes, AUGMENT_SIZES, AUGMENT_SEEDS)


def augment_quotes(spark: SparkSession, folder: str) -> DataFrame:
    quotes = augmentation.quotes_with_identity(spark, folder)
    augmented = augmentation.augment_quotes(quotes, AUGMENT_SIZES, AUGMENT_SEEDS, AUGMENT_FACTOR)
    return augmentation.write_augmented(augmented, scratch_path(spark, "augmented-quotes"))


def _augmented(spark: SparkSession, folder: str) -> DataFrame:
    """Both enlarged datasets with samples small enough for trial runs."""
    quotes = augmentation.quotes_with_identity(spark, folder)
    return augmentation.augment_quotes(quotes, TRIAL_SIZES, AUGMENT_SEEDS, AUGMENT_FACTOR)


def augmented_ticker_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-year statistics of each enlarged dataset, tagged with ``dataset``."""
    augmented = _augmented(spark, folder)
    parts = [ticker_reports.ticker_year_aggregates(augmented.where(F.col("dataset") == i))
             .select(F.lit(i).alias("dataset"), "*") for i in (1, 2)]
    return parts[0].unionByName(parts[1]).orderBy("dataset", "ticker", "year")


def augmented_industry_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The industry-year report of each enlarged dataset, tagged with ``dataset``."""
    augmented = _augmented(spark, folder)
    parts = [industry_reports.industry_year_report(augmented.where(F.col("dataset") == i))
             .select(F.lit(i).alias("dataset"), "*") for i in (1, 2)]
    out = parts[0].unionByName(parts[1])
    return out.orderBy("dataset", "sector", F.col("industry_percent_change").desc_nulls_last(), "industry", "year")


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return approximate.approx_distinct_tickers(prices, listed=listed)


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return approximate.approx_volume_quantiles(prices, listed=listed)


def approx_daily_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_daily_change_quantiles(_quotes(spark, folder))


def approx_most_traded_tickers(spark: SparkSession, folder: str) -> DataFrame:
    prices, listed = _priced(spark, folder)
    return approximate.approx_most_traded_tickers(prices, listed=listed)


def ticker_return_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.ticker_return_clusters(_ticker_years(spark, folder))


def next_year_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.next_year_direction_model(_ticker_years(spark, folder))


def parse_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed.parse_price_lines(read_price_lines(spark, folder))


def rejected_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed.rejected_price_lines(read_price_lines(spark, folder))


def parse_listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed.parse_listing_lines(read_listing_lines(spark, folder))


def rejected_listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed.rejected_listing_lines(read_listing_lines(spark, folder))


def price_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingestion.price_file_summary(read_price_lines(spark, folder))


def upsert_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed lines into a keyed table, path by path in arrival order, and read it back."""
    from stockyard.streaming.incremental import merge_price_files
    return merge_price_files(spark, read_price_lines(spark, folder), scratch_path(spark, "daily-prices"))


def redelivered_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingestion.redelivered_price_rows(landed.parse_price_lines(read_price_lines(spark, folder)))


def prepare_quotes_from_files(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "quotes-from-files")
    return ingestion.load_quotes_table(spark, *_lines(spark, folder), table="quotes_from_files",
                                       location=f"{base}/quotes", quarantine_path=f"{base}/quarantine")


def ticker_year_stats_from_files(spark: SparkSession, folder: str) -> DataFrame:
    base, lines = scratch_path(spark, "stats-from-files"), _lines(spark, folder)
    stats = _written_csv(ingestion.ticker_year_stats_from_files(*lines), f"{base}/report")
    ingestion.quarantine(*lines, f"{base}/quarantine")
    return sort_by_keys(stats, ["ticker", "year"])


def industry_year_stats_from_files(spark: SparkSession, folder: str) -> DataFrame:
    base, lines = scratch_path(spark, "industries-from-files"), _lines(spark, folder)
    report = _written_csv(ingestion.industry_year_stats_from_files(*lines), f"{base}/report")
    ingestion.quarantine(*lines, f"{base}/quarantine")
    return _by_sector(report)


def ticker_year_stats_latest(spark: SparkSession, folder: str) -> DataFrame:
    return ingestion.ticker_year_stats_latest(*_lines(spark, folder))


def _returns(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Daily returns of all listed tickers, and the listings."""
    prices, listed = _priced(spark, folder)
    return price_history.ticker_daily_returns(prices, listed), listed


def ticker_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _returns(spark, folder)[0]


def ticker_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    return price_history.ticker_drawdowns(_returns(spark, folder)[0])


def ticker_market_betas(spark: SparkSession, folder: str) -> DataFrame:
    return price_history.ticker_market_betas(_returns(spark, folder)[0])


def sector_daily_index(spark: SparkSession, folder: str) -> DataFrame:
    return price_history.sector_daily_index(*_returns(spark, folder))


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return price_history.trading_gaps(read_prices(spark, folder))


def shared_trend_groups(spark: SparkSession, folder: str) -> DataFrame:
    return price_history.shared_trend_groups(ticker_reports.ticker_year_aggregates_from_tables(*_inputs(spark, folder)))


def ticker_year_stats_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return price_history.ticker_year_stats_by_exchange(*_priced(spark, folder))


def sample_prices_by_ticker_year(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the prices that keeps every ticker and year."""
    return price_history.sample_prices_by_ticker_year(read_prices(spark, folder))


def returns_as_delivered(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return deliveries.returns_as_delivered(landed.parse_price_lines(read_price_lines(spark, folder)))


def resent_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return deliveries.resent_file_changes(read_price_lines(spark, folder))


def ticker_rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return price_patterns.ticker_rolling_volatility(_returns(spark, folder)[0])


def overlapping_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    returns, listed = _returns(spark, folder)
    return price_patterns.overlapping_drawdowns(price_history.ticker_drawdowns(returns), listed)


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return price_patterns.momentum_backtest(_returns(spark, folder)[0].checkpoint())


def ticker_count_cube(spark: SparkSession, folder: str) -> DataFrame:
    return overviews.ticker_count_cube(*_priced(spark, folder))


def trailing_year_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary per trading day, then answer every trailing year from the stored table."""
    path = scratch_path(spark, "daily-change-summaries")
    overviews.daily_change_summaries(industry_reports.daily_price_change(_quotes(spark, folder))).write.parquet(path)
    return overviews.trailing_year_quantiles(spark.read.parquet(path))


def suspect_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the prices into a table of sound rows and a quarantine, and return the quarantine."""
    base = scratch_path(spark, "checked-prices")
    preparation.split_suspect_prices(read_prices(spark, folder), f"{base}/sound", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def correlated_ticker_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return price_patterns.correlated_ticker_pairs(_returns(spark, folder)[0].checkpoint())


def price_level_segments(spark: SparkSession, folder: str) -> DataFrame:
    return price_patterns.price_level_segments(_returns(spark, folder)[0])
