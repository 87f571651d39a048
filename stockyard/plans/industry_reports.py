"""Per sector, industry and year: industry change and the leading tickers.

Every report is two stacked aggregates over one scan: first per member
(ticker and year), which collapses daily rows map-side, then per (sector,
industry, year) over those member rows. Given ``listed`` (the priced listings),
the reports read plain prices and join the labels onto the member rows, so the
join touches one row per ticker-year instead of every daily row. Leaders are
chosen on unrounded values with ties to the smallest ticker.

``on_zero`` says what a change from a zero base gives: null, 0 or a failure.

* ``industry_year_stats``: summed daily opens to summed closes, the best single
  day, and the ticker with the largest yearly volume (the warehouse variant).
* ``industry_year_peaks``: as above but unrounded, and the volume leader is the
  largest single-day volume (the DataFrame variant).
* ``industry_year_returns``: the tickers' summed first opens to summed last
  closes, the best ticker over the year and the largest yearly volume (the
  line-based variant).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.numeric import percent_change, round_to
from stockyard.functions.text import year_of
from stockyard.operators.aggregates import (
    earliest,
    group_totals,
    latest,
    leader_label,
    leader_struct,
    leader_value,
)
from stockyard.operators.ranking import (
    number_rows,
    sort_by_group_metric,
    sort_by_metric,
    top_k,
    top_per_group,
)
from stockyard.plans.preparation import attach_labels, clean_measures
from stockyard.schemas import GROUP

REPORT_COLUMNS = ["sector", "industry", "year", "industry_percent_change", "ticker_max_change",
                  "max_percent_change", "ticker_max_volume", "max_volume"]


def daily_price_change(quotes: DataFrame) -> DataFrame:
    """Each quote row with a date: labels, year, ticker, date, open, close and its daily change."""
    q = clean_measures(quotes.where(F.col("date").isNotNull()))
    return q.select("sector", "industry", year_of("date").alias("year"), "ticker", "date", "open", "close",
                    percent_change("open", "close").alias("percent_change"))


def _labelled(rows: DataFrame, listed: DataFrame | None, per_member) -> DataFrame:
    """Per-member aggregates with sector and industry.

    From quotes (``listed`` None) the labels are grouping keys. From prices the
    aggregates are computed per ticker and year first and the labels joined onto
    those rows, since each priced ticker has exactly one listing.
    """
    d = clean_measures(rows.where(F.col("date").isNotNull())).withColumn("year", year_of("date"))
    if listed is None:
        return per_member(d.groupBy(*GROUP, "ticker"))
    measures = per_member(d.where(F.col("ticker").isNotNull()).groupBy("year", "ticker"))
    return attach_labels(measures, listed, ["sector", "industry"])


def _member_totals(grouped, on_zero="null"):
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("open").alias("sum_open"),
        F.sum("close").alias("sum_close"),
        F.max(percent_change("open", "close", on_zero)).alias("best_day"),
        F.max("volume").alias("max_day_volume"),
        F.sum("volume").alias("total_volume"),
    )


def _member_returns(grouped):
    return grouped.agg(
        earliest("open", "date").alias("first_open"),
        latest("close", "date").alias("last_close"),
        F.sum("volume").alias("total_volume"),
    )


def _members(quotes: DataFrame, listed: DataFrame | None = None, on_zero: str = "null") -> DataFrame:
    """Per (sector, industry, year, ticker): rows, sums, best day, largest day volume, yearly volume."""
    return _labelled(quotes, listed, partial(_member_totals, on_zero=on_zero))


def _leaders(members: DataFrame, volume: str) -> DataFrame:
    return members.groupBy(*GROUP).agg(
        F.sum("sum_open").alias("sum_open"),
        F.sum("sum_close").alias("sum_close"),
        leader_struct("ticker", "best_day").alias("_gain"),
        leader_struct("ticker", volume).alias("_volume"),
    )


def industry_year_report(quotes: DataFrame, listed: DataFrame | None = None, on_zero: str = "null") -> DataFrame:
    """Unsorted rows of :func:`industry_year_stats`; with ``listed``, ``quotes`` may be plain prices."""
    g = _leaders(_members(quotes, listed, on_zero), "total_volume")
    return g.select(
        *GROUP,
        round_to(percent_change("sum_open", "sum_close", on_zero)).alias("industry_percent_change"),
        leader_label("_gain").alias("ticker_max_change"),
        round_to(leader_value("_gain")).alias("max_percent_change"),
        leader_label("_volume").alias("ticker_max_volume"),
        leader_value("_volume").alias("max_volume"),
    )


def industry_year_stats(quotes: DataFrame, listed: DataFrame | None = None, on_zero: str = "null") -> DataFrame:
    """Industry change from summed opens to summed closes, best single day, largest yearly volume.

    Sorted by sector, industry change descending (nulls last), industry, year.
    """
    return sort_by_group_metric(industry_year_report(quotes, listed, on_zero), ["sector"], "industry_percent_change",
                                ["industry", "year"])


def industry_year_top10(quotes: DataFrame, k: int = 10, listed: DataFrame | None = None) -> DataFrame:
    """The first ``k`` rows of :func:`industry_year_stats` in report order."""
    order = [F.col("sector").asc(), F.col("industry_percent_change").desc_nulls_last(),
             F.col("industry").asc(), F.col("year").asc()]
    return top_k(industry_year_report(quotes, listed), order, k)


def industry_year_peaks_unsorted(quotes: DataFrame, listed: DataFrame | None = None, on_zero: str = "null") -> DataFrame:
    g = _leaders(_members(quotes, listed, on_zero), "max_day_volume")
    return g.select(
        *GROUP,
        percent_change("sum_open", "sum_close", on_zero).alias("industry_percent_change"),
        leader_label("_gain").alias("ticker_max_change"),
        round_to(leader_value("_gain")).alias("max_percent_change"),
        leader_label("_volume").alias("ticker_max_volume"),
        leader_value("_volume").alias("max_volume"),
    )


def industry_year_peaks(quotes: DataFrame, listed: DataFrame | None = None, on_zero: str = "null") -> DataFrame:
    """Unrounded industry change, best single day, and the largest single-day volume.

    Sorted by sector, industry change descending (nulls last), industry, year.
    """
    return sort_by_group_metric(industry_year_peaks_unsorted(quotes, listed, on_zero), ["sector"],
                                "industry_percent_change", ["industry", "year"])


def ticker_year_returns(quotes: DataFrame, listed: DataFrame | None = None, on_zero: str = "null") -> DataFrame:
    """Per ticker in each group: first open, last close by date, their change and yearly volume."""
    members = _labelled(quotes, listed, _member_returns)
    return members.select(*GROUP, "ticker", "first_open", "last_close",
                          percent_change("first_open", "last_close", on_zero).alias("percent_change"),
                          "total_volume")


def _period_groups(quotes: DataFrame, listed: DataFrame | None = None, on_zero: str = "null") -> DataFrame:
    members = ticker_year_returns(quotes, listed, on_zero)
    return members.groupBy(*GROUP).agg(
        F.sum("first_open").alias("sum_open"),
        F.sum("last_close").alias("sum_close"),
        leader_struct("ticker", "percent_change").alias("_gain"),
        leader_struct("ticker", "total_volume").alias("_volume"),
    )


def industry_year_returns(quotes: DataFrame, listed: DataFrame | None = None, on_zero: str = "null") -> DataFrame:
    """Change from the tickers' summed first opens to summed last closes; best and most traded ticker.

    Sorted by industry change descending (nulls last), then sector, industry, year.
    """
    g = _period_groups(quotes, listed, on_zero)
    out = g.select(
        *GROUP,
        round_to(percent_change("sum_open", "sum_close", on_zero)).alias("industry_percent_change"),
        leader_label("_gain").alias("ticker_max_change"),
        round_to(leader_value("_gain")).alias("max_percent_change"),
        leader_label("_volume").alias("ticker_max_volume"),
        leader_value("_volume").alias("max_volume"),
    )
    return sort_by_metric(out, "industry_percent_change", GROUP)


def industry_year_totals(quotes: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Per group: rows, sums of opens, closes and volumes, largest daily change and daily volume."""
    if listed is None:
        d = quotes.where(F.col("date").isNotNull()).withColumn("year", year_of("date"))
        return group_totals(d, GROUP)
    return _members(quotes, listed).groupBy(*GROUP).agg(
        F.sum("rows").alias("rows"),
        F.sum("sum_open").alias("sum_open"),
        F.sum("sum_close").alias("sum_close"),
        F.sum("total_volume").alias("sum_volume"),
        F.max("best_day").alias("max_percent_change"),
        F.max("max_day_volume").alias("max_volume"),
    )


def industry_report_comparison(quotes: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Industry change by the all-days rule next to the first-open-to-last-close rule."""
    all_days = industry_year_peaks_unsorted(quotes, listed).select(
        *GROUP, F.col("industry_percent_change").alias("all_days_change"))
    period = _period_groups(quotes, listed).select(
        *GROUP, percent_change("sum_open", "sum_close").alias("period_change"))
    joined = all_days.join(period, GROUP)
    return joined.withColumn("difference", F.col("period_change") - F.col("all_days_change"))


def daily_gain_rank(quotes: DataFrame) -> DataFrame:
    """Every daily row numbered inside its group by change (largest first, nulls last), ticker, date.

    An industry-year of any size is split across partitions by range.
    """
    daily = daily_price_change(quotes).select(*GROUP, "ticker", "date", "percent_change")
    order = [F.col("percent_change").desc_nulls_last(), F.col("ticker").asc(), F.col("date").asc()]
    ranked = number_rows(daily, GROUP, order, name="gain_rank")
    return ranked.select(*GROUP, "gain_rank", "ticker", "date", "percent_change")


def industry_volume_ranking(quotes: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Tickers of each group numbered by total yearly volume, largest first, nulls last."""
    members = ticker_year_returns(quotes, listed).select(*GROUP, "ticker", "total_volume")
    order = [F.col("total_volume").desc_nulls_last(), F.col("ticker").asc()]
    ranked = number_rows(members, GROUP, order, name="volume_rank")
    return ranked.select(*GROUP, "ticker", "total_volume", "volume_rank")


def top_yearly_gainers(quotes: DataFrame, k: int = 1, listed: DataFrame | None = None) -> DataFrame:
    """The ``k`` tickers of each group with the largest first-open-to-last-close change."""
    members = ticker_year_returns(quotes, listed).where(F.col("percent_change").isNotNull())
    order = [F.col("percent_change").desc(), F.col("ticker").asc()]
    ranked = top_per_group(members, GROUP, order, k, name="gain_rank")
    return ranked.select(*GROUP, "gain_rank", "ticker", "percent_change")
