"""Approximate overviews for very large inputs: sketches that merge across partitions.

HyperLogLog++ for distinct counts and the Greenwald-Khanna quantile summary
(``percentile_approx``) are both mergeable, so they aggregate map-side and a
hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.numeric import nan_to_null, percent_change
from stockyard.functions.text import year_of
from stockyard.operators.ranking import top_k
from stockyard.plans.preparation import attach_labels
from stockyard.schemas import GROUP

# Relative standard deviation of the distinct-count sketch and rank accuracy of the quantile summary.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_tickers(quotes: DataFrame, rsd: float = DISTINCT_RSD,
                            listed: DataFrame | None = None) -> DataFrame:
    """Estimated number of distinct tickers per sector, industry and year.

    With ``listed``, ``quotes`` may be plain prices: ticker-years are found from
    the prices and labelled before counting.
    """
    d = quotes.where(F.col("date").isNotNull()).withColumn("year", year_of("date"))
    if listed is not None:
        members = d.where(F.col("ticker").isNotNull()).select("ticker", "year").distinct()
        d = attach_labels(members, listed, ["sector", "industry"])
    return d.groupBy(*GROUP).agg(F.approx_count_distinct("ticker", rsd).alias("tickers"))


def approx_volume_quantiles(quotes: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                            listed: DataFrame | None = None) -> DataFrame:
    """Approximate median and 90th percentile of daily volume per ticker and year, with exact counts.

    With ``listed``, ``quotes`` may be plain prices; only listed tickers are kept,
    after the per-ticker-year summaries are built.
    """
    d = (quotes.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
         .select("ticker", year_of("date").alias("year"), nan_to_null("volume").alias("volume"))
         .where(F.col("volume").isNotNull()))
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    out = d.groupBy("ticker", "year").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    if listed is not None:
        out = attach_labels(out, listed, [])
    return out.select("ticker", "year", "rows", F.col("_q")[0].alias("volume_p50"),
                      F.col("_q")[1].alias("volume_p90"))


def approx_daily_change_quantiles(quotes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the daily percent change per sector, industry and year."""
    d = (quotes.where(F.col("date").isNotNull())
         .select(*GROUP[:2], year_of("date").alias("year"),
                 percent_change(nan_to_null("open"), nan_to_null("close")).alias("change"))
         .where(F.col("change").isNotNull()))
    q = F.percentile_approx("change", [0.25, 0.5, 0.75], accuracy)
    out = d.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(*GROUP, "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def approx_most_traded_tickers(quotes: DataFrame, k: int = 20, listed: DataFrame | None = None) -> DataFrame:
    """The ``k`` tickers with the largest total volume.

    Totals are exact: one partial-aggregated sum per ticker, then a per-partition
    top-k; both stay small however many daily rows there are. With ``listed``,
    ``quotes`` may be plain prices and only listed tickers are kept.
    """
    totals = (quotes.where(F.col("ticker").isNotNull()).groupBy("ticker")
              .agg(F.sum(nan_to_null("volume")).alias("total_volume"))
              .where(F.col("total_volume").isNotNull()))
    if listed is not None:
        totals = attach_labels(totals, listed, [])
    return top_k(totals, [F.col("total_volume").desc(), F.col("ticker").asc()], k)
