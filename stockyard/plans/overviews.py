"""Overviews at every level: ticker counts with all subtotals, and quantiles of any stretch of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.text import year_of
from stockyard.plans.preparation import attach_labels

#: Size of the quantile summaries: ranks are off by about a third of a percent.
SUMMARY_SIZE = 1024
QUANTILES = {"p05": 0.05, "median": 0.5, "p95": 0.95}


def ticker_count_cube(prices: DataFrame, listed: DataFrame) -> DataFrame:
    """Distinct tickers for every combination of exchange, sector, industry and year, null meaning all.

    A ticker has one listing, so once its quotes are reduced to one row for each of its years
    and one for all of them, plain counts are exact at every level and add up map-side.
    """
    years = prices.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()).select("ticker", year_of("date").alias("year")).distinct()
    every = years.groupBy("ticker").agg(F.collect_list("year").alias("years")).select(
        "ticker", F.explode(F.concat("years", F.array(F.lit(None).cast("int")))).alias("year"))
    rows = attach_labels(every, listed, ["exchange", "sector", "industry"])
    return prices.sparkSession.sql("SELECT exchange, sector, industry, year, count(*) AS tickers FROM {rows} "
                                   "GROUP BY year, CUBE(exchange, sector, industry)", rows=rows)


def daily_change_summaries(changes: DataFrame) -> DataFrame:
    """One mergeable summary of the daily price changes of each trading day: date, rows and summary."""
    return changes.where("percent_change is not null").groupBy("date").agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_double("percent_change", SUMMARY_SIZE).alias("summary"))


def merge_summaries(summaries: DataFrame, *groups: Column) -> DataFrame:
    """Summaries combined per group; without groups, all of them."""
    return summaries.groupBy(*groups).agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))


def with_quantiles(summaries: DataFrame) -> DataFrame:
    """``summaries`` with their approximate quantiles in place of the summary; each is one of the summarised values."""
    values = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return summaries.select(*[c for c in summaries.columns if c != "summary"], *values)


def trailing_year_quantiles(summaries: DataFrame) -> DataFrame:
    """Per month with values: rows and quantiles of the twelve months that end with it, from stored summaries."""
    months = merge_summaries(summaries, F.trunc("date", "month").alias("of")).checkpoint()
    reached = months.select("rows", "summary", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(11)), lambda later: F.add_months("of", later))).alias("month"))
    return with_quantiles(merge_summaries(reached.join(months.select(F.col("of").alias("month")), "month", "left_semi"), F.col("month")))
