"""Per ticker and calendar year: change from first to last close, price range, mean volume.

All statistics come from one aggregation over ``(ticker, name, year)`` with
partial aggregation before the shuffle; the first and last close are ordered by
date (then value), never by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.numeric import percent_change, round_to
from stockyard.functions.text import format_row, plain_decimal, year_of
from stockyard.operators.aggregates import earliest, first_day, last_day, latest, nest_history
from stockyard.operators.transforms import flatten_history
from stockyard.plans.preparation import attach_labels, clean_measures, priced_listings
from stockyard.schemas import QUOTES
from stockyard.sources.catalog import create_table, define_view, load_table

STATS_COLUMNS = ["ticker", "name", "year", "percent_change", "min_price", "max_price", "avg_volume"]


def _ticker_year_measures(rows: DataFrame, labels: list[str]) -> DataFrame:
    q = clean_measures(rows.where(F.col("date").isNotNull()))
    return q.groupBy("ticker", *labels, year_of("date").alias("year")).agg(
        earliest("close", "date").alias("first_close"),
        latest("close", "date").alias("last_close"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        F.avg("volume").alias("avg_volume"),
    )


def ticker_year_aggregates(quotes: DataFrame, on_zero: str = "null") -> DataFrame:
    """Unsorted ticker-year statistics; rows with a null date are ignored, NaN counts as null."""
    return _finish_stats(_ticker_year_measures(quotes, ["name"]), on_zero)


def ticker_year_aggregates_from_tables(prices: DataFrame, listings: DataFrame, on_zero: str = "null") -> DataFrame:
    """:func:`ticker_year_aggregates` of the prepared quotes, aggregating prices before the join.

    Every priced ticker has exactly one listing, so statistics per ticker and year
    can be computed from the prices alone and the name joined onto one row per
    ticker-year instead of onto every daily row.
    """
    measures = _ticker_year_measures(prices.where(F.col("ticker").isNotNull()), [])
    named = attach_labels(measures, priced_listings(prices, listings), ["name"])
    return _finish_stats(named, on_zero)


def ticker_year_stats_from_tables(prices: DataFrame, listings: DataFrame, on_zero: str = "null") -> DataFrame:
    """:func:`ticker_year_stats` straight from prices and listings (aggregation before the join)."""
    return ticker_year_aggregates_from_tables(prices, listings, on_zero).orderBy("ticker", "year")


def _finish_stats(stats: DataFrame, on_zero: str) -> DataFrame:
    return stats.select(
        "ticker", "name", "year",
        round_to(percent_change("first_close", "last_close", on_zero)).alias("percent_change"),
        "min_price", "max_price",
        round_to("avg_volume").alias("avg_volume"),
    )


def ticker_year_stats(quotes: DataFrame, on_zero: str = "null") -> DataFrame:
    """Ticker-year statistics sorted by ticker, then year.

    percent_change = (last close - first close) / first close * 100, where first
    and last are the non-null closes on the earliest and latest dates (smallest
    first, largest last on a tied date). Changes and mean volume are rounded half
    up to 2 places.
    """
    return ticker_year_aggregates(quotes, on_zero).orderBy("ticker", "year")


def ticker_year_endpoints(quotes: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Per ticker and year: the first and last non-null close by date and their dates.

    With ``listed``, ``quotes`` may be plain prices; listed tickers are kept after aggregating.
    """
    q = clean_measures(quotes.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()))
    out = q.groupBy("ticker", year_of("date").alias("year")).agg(
        first_day("close", "date").alias("first_date"),
        earliest("close", "date").alias("first_close"),
        last_day("close", "date").alias("last_date"),
        latest("close", "date").alias("last_close"),
    )
    if listed is not None:
        out = attach_labels(out, listed, [])
    return out.select("ticker", "year", "first_date", "first_close", "last_date", "last_close")


def ticker_yearly_history(stats: DataFrame) -> DataFrame:
    """One row per ticker: its name and its yearly statistics as a list in year order."""
    fields = ["percent_change", "min_price", "max_price", "avg_volume"]
    return nest_history(stats, ["ticker", "name"], "year", fields)


def history_rows(history: DataFrame) -> DataFrame:
    """Expand :func:`ticker_yearly_history` back into ticker-year rows."""
    return flatten_history(history, "history").select(*STATS_COLUMNS)


def ticker_year_stats_lines(stats: DataFrame) -> DataFrame:
    """Each statistics row as one tab-separated line; numbers as plain decimals, null as empty."""
    fields = [F.col("ticker"), F.col("name"), F.col("year").cast("string")]
    fields += [plain_decimal(c) for c in ["percent_change", "min_price", "max_price", "avg_volume"]]
    return stats.select(format_row(fields, "\t").alias("line"))


def ticker_year_stats_peek(spark: SparkSession, quotes: DataFrame, location: str,
                           table: str = "quotes", view: str = "ticker_year_stats", n: int = 10) -> DataFrame:
    """Recreate a typed ``quotes`` table at ``location``, load it, define the statistics view on it.

    Returns ``n`` rows of the view, in no particular order.
    """
    create_table(spark, table, QUOTES, location)
    load_table(quotes.select(*[f.name for f in QUOTES.fields]), table)
    stats = define_view(ticker_year_aggregates(spark.table(table)), view)
    return stats.limit(n)
