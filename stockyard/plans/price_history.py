"""Price histories: daily returns, drawdowns, market betas, sector indexes, trends and trading gaps.

All of them first reduce the daily rows to one row per ticker and trading day with
partial aggregation, so repeated deliveries and a heavily repeated ticker are combined
before any shuffle. Windows then run over one ticker's or one sector's trading days,
whose number is bounded by the calendar and does not grow with the rows of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.numeric import nan_to_null, percent_change
from stockyard.functions.text import year_of
from stockyard.operators.aggregates import earliest, latest
from stockyard.operators.joins import lookup_join
from stockyard.operators.ranking import number_rows
from stockyard.plans.augmentation import with_identity
from stockyard.operators.sampling import sample_rank
from stockyard.plans.preparation import attach_labels


def ticker_daily_returns(prices: DataFrame, listed: DataFrame) -> DataFrame:
    """Per listed ticker and day: its close and the percent change from its previous close.

    Only finite closes above 0 count; the largest stands for a day with several.
    """
    usable = F.col("date").isNotNull() & F.col("ticker").isNotNull() & (F.col("close") > 0) & (F.col("close") < float("inf"))
    closes = prices.where(usable).groupBy("ticker", "date").agg(F.max("close").alias("close"))
    days = Window.partitionBy("ticker").orderBy("date")
    return (attach_labels(closes, listed, [])
            .withColumn("previous_close", F.lag("close").over(days))
            .select("ticker", "date", "close", "previous_close",
                    percent_change("previous_close", "close").alias("percent_change")))


def ticker_drawdowns(returns: DataFrame) -> DataFrame:
    """Per ticker, the deepest fall below an earlier highest close, with the days of peak and trough.

    Ties go to the earliest day; a ticker that never falls has its first day as both.
    """
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct("close", (-F.unix_date("date")).alias("age"), "date")).over(so_far)
    falls = returns.select("ticker", "date", "close", peak.alias("peak")).withColumn(
        "fall", percent_change("peak.close", "close"))
    deepest = falls.groupBy("ticker").agg(F.min(F.struct("fall", "date", "close", "peak")).alias("low"))
    return deepest.select("ticker", F.col("low.fall").alias("max_drawdown"),
                          F.col("low.peak.date").alias("peak_date"), F.col("low.peak.close").alias("peak_close"),
                          F.col("low.date").alias("trough_date"), F.col("low.close").alias("trough_close"))


def ticker_market_betas(returns: DataFrame) -> DataFrame:
    """Per ticker: days with a return, and beta and correlation of its returns with the mean of all tickers.

    Both are null where one of the two series does not vary, beta only where the market does not.
    """
    moved = returns.where(F.col("percent_change").isNotNull()).select("ticker", "date", "percent_change")
    market = moved.groupBy("date").agg(F.avg("percent_change").alias("market")).checkpoint()
    own, all_tickers = F.col("percent_change"), F.col("market")
    measured = lookup_join(moved, market, "date", validate=False).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop(own, all_tickers).alias("covariance"),
        F.var_pop(all_tickers).alias("market_variance"), F.var_pop(own).alias("own_variance"),
        (F.min(all_tickers) < F.max(all_tickers)).alias("market_varies"), (F.min(own) < F.max(own)).alias("own_varies"))
    beta = F.when(F.col("market_varies"), F.try_divide("covariance", "market_variance"))
    correlation = F.when(F.col("market_varies") & F.col("own_varies"), F.try_divide(
        F.col("covariance"), F.sqrt("market_variance") * F.sqrt("own_variance")))
    return measured.select("ticker", "days", beta.alias("beta"), correlation.alias("correlation"))


def sector_daily_index(returns: DataFrame, listed: DataFrame) -> DataFrame:
    """Per sector and day: tickers with a return, their mean return, and the index that chains these from 100."""
    moved = attach_labels(returns.where(F.col("percent_change").isNotNull()), listed, ["sector"])
    daily = moved.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg("percent_change").alias("mean_return"))
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("index_level", F.lit(100.0) * F.product(1 + F.col("mean_return") / 100).over(so_far))


def trading_gaps(prices: DataFrame) -> DataFrame:
    """Runs of trading days without a row of a ticker that has rows before and after them.

    A trading day is any date with a row of any ticker. Numbering these dates is the
    only step in one task; it holds one row per calendar day.
    """
    present = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select("ticker", "date").distinct()
    calendar = present.select("date").distinct().withColumn(
        "day", F.row_number().over(Window.orderBy("date")).cast("long")).checkpoint()
    days = Window.partitionBy("ticker").orderBy("date")
    steps = lookup_join(present, calendar, "date", validate=False).select(
        "ticker", F.lag("date").over(days).alias("last_before"), F.col("date").alias("first_after"),
        (F.col("day") - F.lag("day").over(days) - 1).alias("missing_days"))
    return steps.where("missing_days > 0")


def shared_trend_groups(stats: DataFrame, width: int = 10) -> DataFrame:
    """Tickers whose changes fell into the same bands of ``width`` points in three consecutive years.

    ``stats`` are ticker-year statistics. Returns the first year, the three bands (their
    lower ends), and the two or more tickers that share them.
    """
    years = Window.partitionBy("ticker").orderBy("year")
    banded = stats.where(F.col("percent_change").isNotNull()).select(
        "ticker", "year", (F.floor(F.col("percent_change") / width) * width).cast("long").alias("band_1"))
    trends = banded.select(
        "ticker", F.col("year").alias("first_year"), "band_1",
        F.lead("band_1", 1).over(years).alias("band_2"), F.lead("band_1", 2).over(years).alias("band_3"),
        F.lead("year", 2).over(years).alias("last_year")).where(F.col("last_year") == F.col("first_year") + 2)
    groups = trends.groupBy("first_year", "band_1", "band_2", "band_3").agg(
        F.count(F.lit(1)).alias("members"), F.array_sort(F.collect_set("ticker")).alias("tickers"))
    return groups.where("members > 1")


def ticker_year_stats_by_exchange(prices: DataFrame, listed: DataFrame) -> DataFrame:
    """Per exchange and year: mean change of its tickers (unrounded, each weighing the same), tickers, total volume."""
    dated = prices.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    close, volume = nan_to_null("close"), nan_to_null("volume")
    yearly = dated.withColumns({"close": close, "volume": volume}).groupBy("ticker", year_of("date").alias("year")).agg(
        earliest("close", "date").alias("first_close"), latest("close", "date").alias("last_close"),
        F.sum("volume").alias("volume"))
    return attach_labels(yearly, listed, ["exchange"]).groupBy("exchange", "year").agg(
        F.avg(percent_change("first_close", "last_close")).alias("mean_change"),
        F.count(F.lit(1)).alias("tickers"), F.sum("volume").alias("total_volume"))


def sample_prices_by_ticker_year(prices: DataFrame, one_in: int = 10, seed: int = 1) -> DataFrame:
    """One row in ``one_in``, rounded up, of every ticker and year, drawn uniformly without replacement.

    Rows are told apart by their content and a copy number, so the draw depends on the
    seed and the rows alone. Null tickers and dates form groups of their own.

    The rows of lowest rank are drawn. Ranks are hashes, so half as many rows again as are wanted
    lie below a fixed rank; only these are numbered, or the whole group where they are too few.
    """
    keys, identity = ["ticker", "_year"], ["hash_a", "hash_b", "copy"]
    rank = sample_rank(seed, identity)
    low = rank <= F.lit(min(2 ** 63 - 1, 3 * 2 ** 63 // one_in - 2 ** 63))
    rows = with_identity(prices).withColumn("_year", year_of("date"))
    sizes = rows.groupBy(F.col("ticker").alias("_ticker"), F.col("_year").alias("_size_year")).agg(
        F.ceil(F.count(F.lit(1)) / one_in).alias("_wanted"), F.count_if(low).alias("_low"))
    same = F.col("ticker").eqNullSafe(F.col("_ticker")) & F.col("_year").eqNullSafe(F.col("_size_year"))
    possible = rows.join(sizes, same & (low | (F.col("_low") < F.col("_wanted")))).select(
        *rows.columns, "_wanted", rank.alias("_rank"))
    numbered = number_rows(possible, keys, [F.col(c) for c in ("_rank", *identity)], name="_number")
    return numbered.where("_number <= _wanted").select(prices.columns)
