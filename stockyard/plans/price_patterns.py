"""Patterns in price histories: volatility, coinciding falls, tickers that move together, price levels, momentum.

All work on the daily returns of ``price_history``, which hold one row per ticker and
trading day, so the rows of one ticker are bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.numeric import percent_change
from stockyard.operators.correlation import correlated_pairs
from stockyard.operators.intervals import overlapping_pairs
from stockyard.operators.segmentation import steady_segments
from stockyard.plans.preparation import attach_labels


def ticker_rolling_volatility(returns: DataFrame, days: int = 30) -> DataFrame:
    """Per ticker and day: number and sample standard deviation of the returns in the last ``days`` calendar days."""
    recent = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(1 - days, Window.currentRow)
    return returns.select("ticker", "date", F.count("percent_change").over(recent).alias("returns"),
                          F.stddev_samp("percent_change").over(recent).alias("volatility"))


def overlapping_drawdowns(drawdowns: DataFrame, listed: DataFrame) -> DataFrame:
    """Pairs of tickers of one sector and industry whose deepest falls share at least one calendar day."""
    falls = attach_labels(drawdowns.where("max_drawdown < 0"), listed, ["sector", "industry"])
    pairs = overlapping_pairs(falls, ["sector", "industry"], "ticker", "peak_date", "trough_date")
    return pairs.withColumn("overlap_days", (F.datediff("overlap_end", "overlap_start") + 1).cast("long"))


def momentum_backtest(returns: DataFrame, one_in: int = 10, months: int = 12) -> DataFrame:
    """Return by month of the tickers that rose most over the ``months`` months before, against that of all tickers.

    Each month holds one in ``one_in`` of the tickers that have a close in the month before and
    one ``months`` earlier, rounded up, the best first and ties by ticker. A ticker without a close
    in the month itself returns 0. The portfolio starts at 100.
    """
    closes = returns.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(F.max_by("close", "date").alias("close"))
    last = closes.agg(F.max("month").alias("last"))

    def shifted(by: int, name: str) -> DataFrame:
        return closes.select("ticker", F.add_months("month", by).alias("month"), F.col("close").alias(name))

    scored = shifted(1, "bought").join(shifted(months + 1, "before"), ["ticker", "month"]).join(
        closes, ["ticker", "month"], "left").join(F.broadcast(last), F.col("month") <= F.col("last"))
    rated = scored.select("month", "ticker", percent_change("before", "bought").alias("score"),
                          F.coalesce(percent_change("bought", "close"), F.lit(0.0)).alias("change"))
    best = Window.partitionBy("month").orderBy(F.col("score").desc(), "ticker")
    placed = rated.withColumns({"place": F.row_number().over(best), "eligible": F.count("*").over(Window.partitionBy("month"))})
    kept = F.col("place") <= F.ceil(F.col("eligible") / one_in)
    monthly = placed.groupBy("month").agg(
        F.count("*").alias("eligible"), F.count_if(kept).alias("held"), F.avg(F.when(kept, F.col("change"))).alias("portfolio_return"),
        F.avg("change").alias("market_return"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("portfolio_value", F.lit(100.0) * F.product(1 + F.col("portfolio_return") / 100).over(so_far))


def correlated_ticker_pairs(returns: DataFrame, threshold: float = 0.9, least_days: int = 20) -> DataFrame:
    """Pairs of tickers whose daily returns correlate above ``threshold``, whatever their industries."""
    series = returns.where("percent_change is not null").select(
        F.col("ticker").alias("member"), F.col("date").alias("day"), F.col("percent_change").alias("value"))
    return correlated_pairs(series, threshold, least_days).withColumnsRenamed({"a": "ticker_a", "b": "ticker_b"})


def _segments(history: pa.Table) -> pa.Table:
    """The segments of one ticker's closes."""
    history = history.sort_by("date")
    levels = np.log(history.column("close").to_numpy())
    ends = steady_segments(levels)
    starts = [0, *ends[:-1]]
    return pa.table({
        "ticker": history.column("ticker").take(starts), "segment_no": pa.array(range(1, len(ends) + 1), pa.int32()),
        "first_date": history.column("date").take(starts), "last_date": history.column("date").take([e - 1 for e in ends]),
        "days": pa.array([e - s for s, e in zip(starts, ends, strict=True)], pa.int64()),
        "level": pa.array([float(np.exp(levels[s:e].mean())) for s, e in zip(starts, ends, strict=True)])})


def price_level_segments(returns: DataFrame) -> DataFrame:
    """Periods of a steady price level per ticker, cut where the logarithm of its close changes its mean.

    Few rows mean much work here, so tickers are dealt over a fixed number of tasks, not by size.
    """
    tasks = int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return returns.select("ticker", "date", "close").repartition(tasks, "ticker").groupBy("ticker").applyInArrow(
        _segments, "ticker string, segment_no int, first_date date, last_date date, days long, level double")
