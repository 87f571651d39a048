"""As-of lookups, overlaps, correlated pairs and price levels on small inputs, against plain versions."""

import datetime
import random
from itertools import combinations

import numpy as np
import pytest

from stockyard.operators.asof import as_of_join, latest_known_before
from stockyard.operators.correlation import correlated_pairs
from stockyard.operators.intervals import overlapping_pairs
from stockyard.operators.segmentation import steady_segments
from stockyard.plans import overviews, price_patterns

DAY = datetime.date(2019, 11, 1)
NOON = datetime.datetime(2020, 1, 1, 12)


def day(n: int) -> datetime.date:
    return DAY + datetime.timedelta(days=n)


def moment(n: int) -> datetime.datetime:
    return NOON + datetime.timedelta(hours=n)


@pytest.mark.parametrize("batch", [3, 10_000])
def test_latest_known_day_with_arrivals_in_any_order(spark, batch):
    rng = random.Random(4)
    rows = [(ticker, day(rng.randrange(900)), moment(rng.randrange(40))) for ticker in "AB" for _ in range(300)] + [("C", day(1), moment(1))]
    expected = {(t, d, k, max((d2 for t2, d2, k2 in rows if t2 == t and d2 < d and k2 <= k), default=None)) for t, d, k in rows}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = latest_known_before(spark.createDataFrame(rows, "ticker string, date date, received_at timestamp"), "ticker", "date", "received_at").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(expected)
    assert {(r.ticker, r.date, r.received_at, r.previous) for r in got} == expected


def test_as_of_join_takes_the_latest_version_that_is_not_later(spark):
    versions = spark.createDataFrame([("a", 1, 10.0), ("a", 5, None), ("a", 7, 30.0), ("b", 4, 1.0)], "k string, t int, v double")
    requests = spark.createDataFrame([("a", t, f"r{t}") for t in (0, 1, 4, 5, 6, 9)] + [("b", 3, "x"), ("c", 3, "y")], "k string, t int, name string")
    got = {(r.k, r.t): r.v for r in as_of_join(requests, versions, ["k"], "t", ["v"]).collect()}
    assert got == {("a", 0): None, ("a", 1): 10, ("a", 4): 10, ("a", 5): None, ("a", 6): None, ("a", 9): 30, ("b", 3): None, ("c", 3): None}


@pytest.mark.parametrize("stretch", [1, 30, 5000])
def test_overlaps_come_once(spark, stretch):
    rng = random.Random(7)
    rows = [(g, f"{g}{i:02d}", day(s), day(s + rng.choice([0, 1, 20, 400]))) for g in "xy" for i in range(40) for s in [rng.randrange(0, 600, 5)]]
    expected = {(a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a, b in combinations(sorted(rows), 2)
                if a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3]}
    got = overlapping_pairs(spark.createDataFrame(rows, "g string, m string, s date, e date"), ["g"], "m", "s", "e", stretch).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_correlated_series_are_found(spark):
    rng = np.random.default_rng(1)
    days, rows, wanted = 900, [], set()
    for i in range(40):
        base = rng.normal(size=days)
        first, last = (0, days) if i % 4 else (200, 420)  # some histories are short
        rows += [(f"a{i}", day(d), float(base[d])) for d in range(days) if d % 7 < 5]
        noise = 0.35 if i % 2 else 1.0  # correlation of about 0.94, or of 0.7
        other = base + noise * rng.normal(size=days)
        rows += [(f"b{i}", day(d), float(other[d])) for d in range(first, last) if d % 7 < 5 and rng.random() > 0.02]
        if i % 2:
            wanted.add((f"a{i}", f"b{i}"))
    rows += [("flat1", day(d), 1.0) for d in range(400)] + [("flat2", day(d), 1.0) for d in range(400)]
    rows += [("few1", day(d), float(d * d % 7)) for d in range(15)] + [("few2", day(d), float(d * d % 7)) for d in range(15)]
    got = {(r.a, r.b): r for r in correlated_pairs(spark.createDataFrame(rows, "member string, day date, value double")).collect()}
    assert set(got) == wanted
    series = {m: {d: v for m2, d, v in rows if m2 == m} for m in ("a1", "b1")}
    common = sorted(series["a1"].keys() & series["b1"].keys())
    exact = np.corrcoef([series["a1"][d] for d in common], [series["b1"][d] for d in common])[0, 1]
    assert got["a1", "b1"].days == len(common) and abs(got["a1", "b1"].correlation - exact) < 1e-12


def plain_cost(values, ends):
    penalty = 2 * np.log(len(values)) * np.var(values)
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip([0, *ends[:-1]], ends))


def test_segments_cost_least():
    rng = np.random.default_rng(5)
    for n in [1, 2, 3, 8, 11]:
        for _ in range(20):
            values = rng.normal(size=n) + 4 * (np.arange(n) > rng.integers(0, n)) - 3 * (np.arange(n) > rng.integers(0, n))
            cuts = [[*inner, n] for k in range(n) for inner in combinations(range(1, n), k)]
            assert plain_cost(values, steady_segments(values)) == pytest.approx(min(plain_cost(values, c) for c in cuts))
    assert steady_segments(np.full(9, 2.5)) == [9] and steady_segments(np.empty(0)) == []
    steps = np.repeat([1.0, 5.0, 2.0], 200) + 0.1 * rng.normal(size=600)
    assert steady_segments(steps) == [200, 400, 600] == steady_segments(steps + 17)


def test_price_levels_of_tickers(spark):
    rows = [("A", day(i), 10.0 if i < 30 else 20.0) for i in range(60)] + [("B", day(3), 7.0)]
    got = price_patterns.price_level_segments(spark.createDataFrame(rows, "ticker string, date date, close double").repartition(5)).collect()
    assert sorted((r.ticker, r.segment_no, r.first_date, r.last_date, r.days, round(r.level, 9)) for r in got) == [
        ("A", 1, day(0), day(29), 30, 10.0), ("A", 2, day(30), day(59), 30, 20.0), ("B", 1, day(3), day(3), 1, 7.0)]


def test_quantiles_of_any_range_come_from_daily_summaries(spark):
    rng = random.Random(2)
    rows = [(day(rng.randrange(500)), rng.choice([rng.gauss(0, 3), 0.5])) for _ in range(30_000)] + [(day(3), None)]
    summaries = overviews.daily_change_summaries(spark.createDataFrame(rows, "date date, percent_change double")).checkpoint()

    def check(got, first, last):
        values = sorted(v for d, v in rows if v is not None and first <= d <= last)
        assert got.rows == len(values)
        for name, q in overviews.QUANTILES.items():
            below, upto = sum(v < got[name] for v in values), sum(v <= got[name] for v in values)
            assert got[name] in values
            assert below + 1 - 0.01 * len(values) <= -(-q * len(values) // 1) <= upto + 0.01 * len(values)

    for first, last in [(0, 499), (10, 10), (37, 260)]:
        asked = summaries.where(f"date between date'{day(first)}' and date'{day(last)}'")
        check(overviews.with_quantiles(overviews.merge_summaries(asked)).first(), day(first), day(last))
    months = {r.month: r for r in overviews.trailing_year_quantiles(summaries).collect()}
    assert sorted(months) == sorted({d.replace(day=1) for d, _ in rows})
    check(months[datetime.date(2019, 11, 1)], day(0), datetime.date(2019, 11, 30))
    check(months[datetime.date(2021, 1, 1)], datetime.date(2020, 2, 1), datetime.date(2021, 1, 31))
