"""Pairs of series that move together, found without comparing all pairs.

Each series is cut into calendar years and quarters. In each of them the signs of random
projections form a signature: two series with correlation r agree on a bit with
probability 1 - acos(r) / pi, so strongly correlated ones agree on many. Pairs that agree
on a whole band of bits, and on enough bits altogether, are candidates, and their exact
correlation decides.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of pairs at the threshold that may have no band in common within one full period.
MISS = 1e-4
#: Bits that candidates are compared in, and how many may differ: about a correlation of 0.3, as series that
#: cover only part of a period agree less than their common days do.
COMPARED, MOST_DIFFERING = 256, 102
#: Periods are numbered: years by themselves, quarters from here on.
QUARTERS = 100_000
#: Series that overlap for longer have a whole calendar year in common, so their quarters need no comparison.
LONG_OVERLAP_DAYS = 731


def _bands(series: int, threshold: float) -> tuple[int, int]:
    """(bits per band, bands): longer bands for more series, and as many as ``MISS`` demands."""
    width = max(8, series.bit_length())
    agree = (1 - math.acos(threshold) / math.pi) ** width
    bands = math.ceil(math.log(MISS) / math.log1p(-agree))
    return width, max(bands, -(-COMPARED // width))


@lru_cache(maxsize=160)
def _projection(period: int, bits: int) -> np.ndarray:
    """The random directions of one period, a row for each of its days."""
    return np.random.default_rng(period).standard_normal((366 if period < QUARTERS else 92, bits), dtype=np.float32)


def _signer(width: int, bands: int):
    """For one series (member, day, value): a row per period and band with the band's bits and the compared bits."""
    def sign(table: pa.Table) -> pa.Table:
        days = table.column("day").to_numpy().astype("datetime64[D]")
        values = table.column("value").to_numpy()
        months = days.astype("datetime64[M]").astype(int) + 1970 * 12
        periods, keys, compared = [], [], []
        for length, base in ((12, 0), (3, QUARTERS)):
            numbers = months // length
            for number in np.unique(numbers):
                own = numbers == number
                change = values[own] - values[own].mean()
                if not change.any():
                    continue
                start = np.datetime64(int(number) * length - 1970 * 12, "M").astype("datetime64[D]")
                place, number = (days[own] - start).astype(int), int(number) + base
                signs = (change / np.abs(change).max()).astype(np.float32) @ _projection(number, width * bands)[place] > 0
                periods.append(number)
                keys.append(signs.reshape(bands, width) @ (1 << np.arange(width)))
                compared.append(np.packbits(signs[:COMPARED]).view(np.int64))
        n = len(periods)
        bits = np.repeat(np.array(compared, np.int64).reshape(n, COMPARED // 64), bands, axis=0)
        member = table.column("member")[0].as_py()
        return pa.table({
            "period": pa.array(np.repeat(np.array(periods, np.int64), bands)), "band": pa.array(np.tile(np.arange(bands), n)),
            "key": pa.array(np.array(keys, np.int64).reshape(-1)), "member": pa.array([member] * (n * bands), pa.string()),
            "first": pa.array(np.full(n * bands, days.min())), "last": pa.array(np.full(n * bands, days.max())),
            **{f"bits{i}": pa.array(bits[:, i]) for i in range(COMPARED // 64)}})

    return sign


def candidate_pairs(series: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of members of ``series`` (member, day, value) that are likely to correlate above ``threshold``."""
    width, bands = _bands(series.select("member").distinct().count(), threshold)
    bits = [f"bits{i}" for i in range(COMPARED // 64)]
    signed = series.groupBy("member").applyInArrow(
        _signer(width, bands), "period long, band long, key long, member string, first date, last date, " + ", ".join(f"{b} long" for b in bits))
    signed = signed.checkpoint()
    join = ["period", "band", "key"]
    a, b = [signed.select(*join, *[F.col(c).alias(f"{c}_{side}") for c in ("member", "first", "last", *bits)]) for side in "ab"]
    differing = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in bits), F.lit(0))
    overlap = F.datediff(F.least("last_a", "last_b"), F.greatest("first_a", "first_b"))
    likely = (F.col("member_a") < F.col("member_b")) & (differing <= MOST_DIFFERING) & (
        (F.col("period") < QUARTERS) | (overlap < LONG_OVERLAP_DAYS))
    return a.join(b, join).where(likely).select(F.col("member_a").alias("a"), F.col("member_b").alias("b")).distinct()


def correlated_pairs(series: DataFrame, threshold: float = 0.9, least_days: int = 20) -> DataFrame:
    """Pairs (a, b, days, correlation) of series whose correlation over their common days is above ``threshold``.

    ``series`` has member, day and value, one row per member and day, values not null. Pairs
    need ``least_days`` common days and two series that vary on them. All returned pairs
    are exact. Nearly all pairs that have at least half a year in common are found; of those
    with fewer common days, some may be missed.
    """
    pairs = candidate_pairs(series, threshold).checkpoint()
    of_a = series.select(F.col("member").alias("a"), "day", F.col("value").alias("value_a"))
    of_b = series.select(F.col("member").alias("b"), "day", F.col("value").alias("value_b"))
    measured = pairs.join(of_a, "a").join(of_b, ["b", "day"]).groupBy("a", "b").agg(
        F.count("*").alias("days"), F.corr("value_a", "value_b").alias("correlation"),
        *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in ("value_a", "value_b")])
    return measured.where((F.col("days") >= least_days) & F.col("value_a_varies") & F.col("value_b_varies")
                          & (F.col("correlation") > threshold)).select("a", "b", "days", "correlation")
