"""Approximate queries against exact brute-force answers on the same rows."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from stockyard.plans import approximate, queries


def test_distinct_tickers_within_bound(spark, small_folder):
    quotes = queries._quotes(spark, small_folder)
    got = {(r.sector, r.industry, r.year): r.tickers for r in approximate.approx_distinct_tickers(quotes).collect()}
    exact = {(r.sector, r.industry, r.year): r.n for r in quotes.where("date IS NOT NULL")
             .groupBy("sector", "industry", F.year("date").alias("year")).agg(F.countDistinct("ticker").alias("n"))
             .collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def _position_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(pos - target) <= 0.01 * n for pos in positions)


def test_volume_quantiles_positions(spark, small_folder):
    quotes = queries._quotes(spark, small_folder)
    groups = defaultdict(list)
    for r in quotes.where("date IS NOT NULL AND volume IS NOT NULL AND NOT isnan(volume)") \
            .select("ticker", F.year("date").alias("year"), "volume").collect():
        groups[(r.ticker, r.year)].append(r.volume)
    got = approximate.approx_volume_quantiles(quotes).collect()
    assert {(r.ticker, r.year) for r in got} == set(groups)
    for r in got:
        values = groups[(r.ticker, r.year)]
        assert r.rows == len(values)
        assert _position_ok(values, r.volume_p50, 0.5) and _position_ok(values, r.volume_p90, 0.9)


def test_daily_change_quartiles_positions(spark, small_folder):
    quotes = queries._quotes(spark, small_folder)
    from stockyard.plans.industry_reports import daily_price_change
    groups = defaultdict(list)
    for r in daily_price_change(quotes).where("percent_change IS NOT NULL").collect():
        groups[(r.sector, r.industry, r.year)].append(r.percent_change)
    for r in approximate.approx_daily_change_quantiles(quotes).collect():
        values = groups[(r.sector, r.industry, r.year)]
        assert r.rows == len(values)
        assert all(_position_ok(values, v, p) for v, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)))


def test_most_traded_tickers(spark, small_folder):
    quotes = queries._quotes(spark, small_folder)
    totals = defaultdict(float)
    seen = set()
    for r in quotes.select("ticker", "volume").collect():
        if r.volume is not None and not math.isnan(r.volume):
            totals[r.ticker] += r.volume
            seen.add(r.ticker)
    got = approximate.approx_most_traded_tickers(quotes, k=3).collect()
    ranked = sorted(totals.values(), reverse=True)
    v = ranked[min(3, len(ranked)) - 1]
    assert len(got) == min(3, len(seen))
    assert all(totals[r.ticker] >= 0.99 * v and abs(r.total_volume - totals[r.ticker]) <= 0.01 * totals[r.ticker]
               for r in got)
    assert {t for t, x in totals.items() if x > 1.01 * v} <= {r.ticker for r in got}


def test_aggregate_first_paths_agree(spark, small_folder):
    from stockyard.plans.preparation import prepare_quotes, priced_listings
    from stockyard.sources.tables import read_listings, read_prices
    prices, listings = read_prices(spark, small_folder), read_listings(spark, small_folder)
    quotes, listed = prepare_quotes(prices, listings), priced_listings(prices, listings)
    for fn in (approximate.approx_distinct_tickers, approximate.approx_volume_quantiles,
               approximate.approx_most_traded_tickers):
        assert sorted(map(tuple, fn(quotes).collect())) == sorted(map(tuple, fn(prices, listed=listed).collect()))
