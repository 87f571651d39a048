"""Preparation: clean prices and listings and join them into ``quotes``, plus its diagnostics.

``quotes`` has one row per price row whose ticker equals a listing ticker exactly
(case and spaces count). Listings are first reduced to those with prices; a
priced ticker listed more than once makes preparation fail before anything is
written. Labels that are null become ``N/A`` and commas in names become spaces.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.numeric import nan_to_null
from stockyard.functions.text import replace_text
from stockyard.operators.aggregates import table_shape
from stockyard.operators.joins import (
    DuplicateKeyError,
    anti_join,
    duplicate_keys,
    lookup_join,
    measure_lookup,
    semi_join,
)
from stockyard.operators.ranking import preview
from stockyard.operators.transforms import drop_columns, fill_missing
from stockyard.schemas import LABELS, MISSING, QUOTES
from stockyard.session import checkpoint_root
from stockyard.sources.files import read_csv, write_csv

QUOTE_COLUMNS = [f.name for f in QUOTES.fields]


def listings_with_prices(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Listing rows whose ticker has at least one price row; rows unchanged, repeats kept."""
    return semi_join(listings, prices, "ticker")


def companies_without_prices(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Listing rows whose ticker has no price row at all; rows unchanged, repeats kept."""
    return anti_join(listings, prices, "ticker")


def unlisted_price_tickers(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Priced tickers without a listing, with their row count and first and last date.

    Prices are aggregated per ticker first (map-side partial aggregation), so
    the anti-join sees one row per ticker.
    """
    per_ticker = (prices.where(F.col("ticker").isNotNull())
                  .groupBy("ticker")
                  .agg(F.count(F.lit(1)).alias("price_rows"),
                       F.min("date").alias("first_date"),
                       F.max("date").alias("last_date")))
    return anti_join(per_ticker, listings, "ticker")


def duplicate_listings(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers listed two or more times: row count, distinct rows and whether the ticker has prices.

    Preparation fails exactly when a returned row has ``has_prices`` true.
    """
    row = F.struct(*[F.col(c) for c in ["exchange", "name", "sector", "industry"]])
    dups = (listings.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct(row).alias("distinct_rows"))
            .where(F.col("listings") >= 2))
    priced = prices.select("ticker").where(F.col("ticker").isNotNull()).distinct() \
        .withColumn("has_prices", F.lit(True))
    return (dups.join(priced, "ticker", "left")
            .select("ticker", "listings", "distinct_rows",
                    F.coalesce(F.col("has_prices"), F.lit(False)).alias("has_prices")))


def duplicate_price_dates(prices: DataFrame) -> DataFrame:
    """Ticker-days with two or more price rows: row count, distinct closes, lowest and highest close.

    NaN closes count as missing. One partial-aggregated pass keyed by ticker and day.
    """
    keyed = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    close = nan_to_null("close")
    return (keyed.groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(close).alias("distinct_closes"),
                 F.min(close).alias("min_close"), F.max(close).alias("max_close"))
            .where(F.col("rows") >= 2))


def clean_labels(listings: DataFrame) -> DataFrame:
    """Null labels become ``N/A``; every comma in a name becomes one space."""
    filled = fill_missing(listings, LABELS, MISSING)
    return filled.withColumn("name", replace_text("name", ",", " "))


def clean_listings(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Priced listings with clean labels, one row per ticker; fails if a priced ticker repeats."""
    cleaned = clean_labels(listings_with_prices(prices, listings))
    repeated = duplicate_keys(cleaned, ["ticker"]).limit(5).collect()
    if repeated:
        raise DuplicateKeyError(f"priced tickers listed more than once: {[tuple(r) for r in repeated]}")
    return cleaned


def priced_listings(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """The clean listing of every priced ticker, checkpointed; fails if a priced ticker repeats.

    One row per listed ticker, so it is far smaller than the prices; the
    checkpoint keeps later joins from scanning the prices again for it.
    """
    checkpoint_root(prices.sparkSession)
    listed = clean_labels(listings_with_prices(prices, listings)).checkpoint()
    measured = measure_lookup(listed, "ticker")
    if measured["max_per_key"] > 1:
        repeated = [tuple(r) for r in duplicate_keys(listed, ["ticker"]).limit(5).collect()]
        raise DuplicateKeyError(f"priced tickers listed more than once: {repeated}")
    return listed


def attach_labels(rows: DataFrame, listed: DataFrame, labels: list[str]) -> DataFrame:
    """Join listing labels onto rows keyed by ticker; rows of unlisted tickers drop out."""
    return lookup_join(rows, listed.select("ticker", *labels), "ticker", validate=False)


def prepare_quotes(prices: DataFrame, listings: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """The quotes table: price rows joined to their clean listing; ``adj_close`` dropped.

    Price values are copied unchanged, NaN included. ``extra`` names further price
    columns to carry along (for example a source row identity). The priced
    listings (one row per listed ticker) are checkpointed once, then validated and
    measured in one small action to size the broadcast, so the prices are read
    once for their ticker set and once for the join.
    """
    listed = priced_listings(prices, listings)
    facts = drop_columns(prices, ["adj_close"])
    joined = attach_labels(facts, listed, LABELS)
    return joined.select(*QUOTE_COLUMNS, *extra)


def quotes_shape(quotes: DataFrame) -> DataFrame:
    """Row and column count of ``quotes`` (repeats counted)."""
    return table_shape(quotes.select(*QUOTE_COLUMNS))


def quotes_preview(quotes: DataFrame, n: int = 5) -> DataFrame:
    """A few rows of ``quotes`` for a quick look; which rows is not fixed."""
    return preview(quotes.select(*QUOTE_COLUMNS), n)


def export_quotes_csv(quotes: DataFrame, path: str, mode: str | None = None) -> DataFrame:
    """Write ``quotes`` as CSV with a header and return the files read back with the quotes types."""
    write_csv(quotes.select(*QUOTE_COLUMNS), path, mode)
    return read_csv(quotes.sparkSession, path, QUOTES)


def clean_measures(quotes: DataFrame) -> DataFrame:
    """NaN prices and volumes become null so that aggregates skip them."""
    return quotes.withColumns({c: nan_to_null(c) for c in ["open", "close", "low", "high", "volume"]})


def with_faults(prices: DataFrame) -> DataFrame:
    """``prices`` with ``reasons``: what makes a row implausible, judged by that row alone; empty for sound rows.

    NaN counts as null. Comparisons with a null value are skipped.
    """
    value = {c: nan_to_null(c) for c in ["open", "close", "low", "high", "volume"]}
    traded = [value[c] for c in ("open", "close", "low", "high")]
    missing = reduce(or_, [c.isNull() for c in value.values()], F.col("ticker").isNull() | F.col("date").isNull())
    outside = [value[c] < value["low"] for c in ("open", "close")] + [value[c] > value["high"] for c in ("open", "close", "low")]
    faults = {"missing": missing, "not_positive": _any(c <= 0 for c in traded), "negative_volume": _any([value["volume"] < 0]),
              "outside_range": _any(outside)}
    return prices.withColumn("reasons", F.array_compact(F.array(*[F.when(found, name) for name, found in faults.items()])))


def _any(conditions) -> Column:
    return reduce(or_, [F.coalesce(c, F.lit(False)) for c in conditions])


def split_suspect_prices(prices: DataFrame, sound: str, quarantine: str) -> None:
    """Write plausible price rows to the folder ``sound`` and the others, with their reasons, to ``quarantine``.

    Together they hold every row once.
    """
    judged = with_faults(prices)
    judged.where(F.size("reasons") == 0).drop("reasons").write.parquet(sound)
    judged.where(F.size("reasons") > 0).write.parquet(quarantine)
