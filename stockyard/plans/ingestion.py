"""Landed files: parse price and company lines, summarise files, keep one current row per day.

Price files arrive as lines; a file may be re-sent later with some values
revised. Arrival order is ``(received_at, path, line_no)``; the latest arrival
for a ticker and day is its current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.aggregates import dedupe_by_key
from stockyard.operators.joins import lookup_join
from stockyard.plans.preparation import prepare_quotes, priced_listings
from stockyard.plans.ticker_reports import ticker_year_stats_from_tables
from stockyard.plans.industry_reports import industry_year_stats
from stockyard.schemas import QUOTES
from stockyard.session import checkpoint_root
from stockyard.sources.catalog import create_table, load_table
from stockyard.sources.landed import (
    classify_price_lines,
    parse_listing_lines,
    parse_price_lines,
    rejected_listing_lines,
    rejected_price_lines,
)

ARRIVAL = ["received_at", "path", "line_no"]
PRICE_VALUES = ["open", "close", "adj_close", "low", "high", "volume"]
CURRENT_COLUMNS = ["ticker", "date", *PRICE_VALUES, "received_at"]


def price_file_summary(lines: DataFrame) -> DataFrame:
    """Per landed price file: line counts by kind and the trading days its accepted rows cover."""
    c = classify_price_lines(lines)
    accepted = F.col("kind") == "accepted"
    return c.groupBy("path").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("headers"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"),
        F.min(F.when(accepted, F.col("date"))).alias("first_date"),
        F.max(F.when(accepted, F.col("date"))).alias("last_date"),
    )


def keyed_prices(parsed: DataFrame) -> DataFrame:
    """Parsed price rows that have a ticker and a date."""
    return parsed.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())


def upsert_daily_prices(parsed: DataFrame) -> DataFrame:
    """One row per (ticker, date) with every value from the last-arriving row, nulls included.

    A decomposable max over (arrival, row), so re-sends of a busy ticker collapse
    map-side before the shuffle.
    """
    latest = dedupe_by_key(keyed_prices(parsed).select("ticker", "date", *ARRIVAL, *PRICE_VALUES),
                           ["ticker", "date"], ARRIVAL)
    return latest.select(*CURRENT_COLUMNS)


def merge_daily_prices(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge parsed rows into stored current rows; the later arrival wins.

    Both sides carry ``path`` and ``line_no`` next to ``received_at``, so the
    arrival order is the same as in :func:`upsert_daily_prices` whichever batch a
    row came in. Merging the same batch again leaves the result unchanged.
    Returns ``CURRENT_COLUMNS`` plus ``path`` and ``line_no``.
    """
    cols = ["ticker", "date", *ARRIVAL, *PRICE_VALUES]
    incoming = keyed_prices(batch).select(*cols)
    if current is not None:
        incoming = current.select(*cols).unionByName(incoming)
    return dedupe_by_key(incoming, ["ticker", "date"], ARRIVAL).select(*CURRENT_COLUMNS, "path", "line_no")


def redelivered_price_rows(parsed: DataFrame) -> DataFrame:
    """Rows for a ticker and day that an earlier-arriving row already delivered.

    ``changed`` is true when any value differs from the earliest row (null equals
    only null). The earliest row of each ticker-day that has more than one row
    comes from a decomposable min; that table (redelivered days only) is
    checkpointed and joined back, broadcast when its measured size allows.
    """
    keyed = keyed_prices(parsed)
    checkpoint_root(parsed.sparkSession)
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL], *[F.col(c) for c in PRICE_VALUES]))
    firsts = (keyed.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("_rows"), first.alias("_first"))
              .where(F.col("_rows") > 1).drop("_rows").checkpoint())
    joined = lookup_join(keyed, firsts, ["ticker", "date"], validate=False)
    is_first = F.struct(*[F.col(c) for c in ARRIVAL]) == F.struct(*[F.col(f"_first.{c}") for c in ARRIVAL])
    same = F.lit(True)
    for c in PRICE_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_first.{c}"))
    return joined.where(~is_first).select(
        "path", "line_no", "ticker", "date", "received_at",
        F.col("_first.received_at").alias("first_received_at"),
        (~same).alias("changed"))


def prepare_quotes_from_files(price_lines: DataFrame, listing_lines: DataFrame) -> DataFrame:
    """Quotes from landed lines: accepted price rows joined to accepted listing rows.

    Every accepted line counts, re-sent ones included; a priced ticker listed more
    than once fails the job.
    """
    return prepare_quotes(parse_price_lines(price_lines), parse_listing_lines(listing_lines))


def ticker_year_stats_from_files(price_lines: DataFrame, listing_lines: DataFrame) -> DataFrame:
    """Ticker-year statistics over quotes prepared from landed files.

    Parsed prices are aggregated per ticker and year before the listing names are
    joined on, which gives the same rows as aggregating the prepared quotes.
    """
    return ticker_year_stats_from_tables(parse_price_lines(price_lines), parse_listing_lines(listing_lines))


def industry_year_stats_from_files(price_lines: DataFrame, listing_lines: DataFrame) -> DataFrame:
    """The industry-year report over quotes prepared from landed files (aggregating before the join)."""
    prices = parse_price_lines(price_lines)
    return industry_year_stats(prices, priced_listings(prices, parse_listing_lines(listing_lines)))


def ticker_year_stats_latest(price_lines: DataFrame, listing_lines: DataFrame) -> DataFrame:
    """Ticker-year statistics over the current row of each ticker and day (latest delivery wins)."""
    current = upsert_daily_prices(parse_price_lines(price_lines))
    return ticker_year_stats_from_tables(current, parse_listing_lines(listing_lines))


def quarantine(price_lines: DataFrame, listing_lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write rejected price and company lines, with their reasons, below ``path``."""
    rejected_price_lines(price_lines).write.mode(mode).parquet(f"{path}/price_lines")
    (rejected_listing_lines(listing_lines).withColumn("reason", F.lit("field_count"))
     .write.mode(mode).parquet(f"{path}/listing_lines"))


def load_quotes_table(spark: SparkSession, price_lines: DataFrame, listing_lines: DataFrame,
                      table: str, location: str, quarantine_path: str) -> DataFrame:
    """Parse landed lines, quarantine bad ones, validate, and load a freshly created quotes table.

    Validation runs before the table is created, so a failure leaves nothing behind.
    """
    quotes = prepare_quotes_from_files(price_lines, listing_lines)
    quarantine(price_lines, listing_lines, quarantine_path)
    create_table(spark, table, QUOTES, location)
    load_table(quotes, table)
    return spark.table(table)
