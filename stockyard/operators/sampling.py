"""Exact, repeatable samples without replacement.

Each row gets a pseudo-random rank ``(xxhash64(seed, key), key)`` from a unique
key, so the draw depends only on the seed and the key values, never on
partitioning or row order. A sample of ``n`` rows is every row whose rank is at
most the ``n``-th smallest rank. That cut is found with a few passes of bucket
counts over hash prefixes (small aggregates, never the rows themselves) and a
final sort of one small boundary bucket. The sample is then a plain filter, so
later samples exclude earlier ones with a predicate instead of a join.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import checkpoint_root

# Stop refining the hash range once the boundary bucket holds at most this many rows.
BOUNDARY_ROWS = 100_000
BUCKET_BITS = 16
# A pool of rows for several samples is cut at one of 2**POOL_BITS hashes, so it has that small a part of the rows too many.
POOL_BITS = 10


class SampleSizeError(ValueError):
    """More rows were asked for than are available."""


def sample_rank(seed: int, key: list[str]) -> Column:
    """The hash part of a row's rank for ``seed``; ties are broken by the key itself."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])


def _lexi_le(cols: list[Column], values: list) -> Column:
    """``tuple(cols) <= tuple(values)`` for non-null values, lexicographically."""
    cond = cols[-1] <= F.lit(values[-1])
    for c, v in zip(reversed(cols[:-1]), reversed(values[:-1])):
        cond = (c < F.lit(v)) | ((c == F.lit(v)) & cond)
    return cond


def _boundary_bucket(ranked: DataFrame, lo: int, hi: int, need: int) -> tuple[int, int, int, int]:
    """Split the hash range ``[lo, hi]`` into at most 2**BUCKET_BITS buckets and find where ``need`` falls.

    Returns ``(shift, bucket, rows in it, rows in earlier buckets)``; the bucket
    is -1 when the range holds fewer than ``need`` rows. Only one summary row
    comes back to the driver; the running sum runs over the bucket counts,
    at most 2**BUCKET_BITS rows.
    """
    width = hi - lo + 1
    shift = max(0, (width - 1).bit_length() - BUCKET_BITS)
    # lo is a multiple of 2**shift, so shifting both ends keeps bucket numbers exact in long arithmetic
    bucket = F.shiftright(F.col("_h"), shift) - F.lit(lo >> shift)
    counts = ranked.where(F.col("_h").between(lo, hi)).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    running = counts.withColumn("upto", F.sum("n").over(
        Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    total = F.sum("n").over(Window.partitionBy())
    row = (running.withColumn("total", total)
           .where((F.col("upto") >= need) | (F.col("upto") == F.col("total")))
           .orderBy("b").limit(1).collect())
    if not row:
        return shift, -1, 0, 0
    b, n, upto = row[0]["b"], row[0]["n"], row[0]["upto"]
    if upto < need:
        return shift, -1, 0, upto
    return shift, b, n, upto - n


def _cut(ranked: DataFrame, n: int, key: list[str]) -> list | None:
    """The rank tuple ``(hash, *key)`` of the ``n``-th smallest row of ``ranked``, or None if it has fewer rows."""
    lo, hi = -(2 ** 63), 2 ** 63 - 1  # inclusive range of hashes still in play
    below = 0  # rows with hash < lo
    while True:
        shift, b, rows, before = _boundary_bucket(ranked, lo, hi, n - below)
        if b < 0:
            return None
        lo = lo + b * (2 ** shift)
        hi = min(hi, lo + 2 ** shift - 1)
        below += before
        if rows <= BOUNDARY_ROWS or shift == 0:
            break
    m = n - below
    boundary = ranked.where(F.col("_h").between(lo, hi)).select("_h", *key)
    row = boundary.orderBy("_h", *key).limit(m).orderBy(F.col("_h").desc(), *[F.col(k).desc() for k in key]) \
        .limit(1).collect()
    return list(row[0])


def sample_filter(df: DataFrame, n: int, seed: int, key: list[str]) -> Column:
    """A predicate selecting exactly ``n`` rows of ``df``; fails if ``df`` has fewer rows.

    Runs small actions on ``df``: one pass of bucket counts over the whole hash
    range, a further pass only while the boundary bucket holds more than
    ``BOUNDARY_ROWS`` rows, and a sort of that bucket. Key columns must be
    non-null and unique together.
    """
    if n < 0:
        raise SampleSizeError("sample size must not be negative")
    if n == 0:
        return F.lit(False)
    ranked = df.select(sample_rank(seed, key).alias("_h"), *key)
    cut = _cut(ranked, n, key)
    if cut is None:
        raise SampleSizeError(f"asked for {n} rows but fewer are available")
    return _lexi_le([sample_rank(seed, key)] + [F.col(k) for k in key], cut)


def sample_pool(df: DataFrame, sizes: list[int], seeds: list[int], key: list[str]) -> DataFrame:
    """The keys of all rows that successive disjoint samples of ``df`` can take, checkpointed.

    A sample passes over at most the rows of earlier samples, so its own rows are among
    the first ``sizes[0] + ... + sizes[i]`` by its rank. One pass over ``df`` counts the
    hashes of every seed and a second one keeps the keys; :func:`sample_filter` finds the
    same rows in the pool as in ``df``. If ``df`` is too small for a sample, the pool has all its rows.
    """
    checkpoint_root(df.sparkSession)
    buckets = [F.shiftright(sample_rank(seed, key), 64 - POOL_BITS) for _, seed in zip(sizes, seeds)]
    needed = F.array(*[F.lit(n).cast("long") for n, _ in zip(accumulate(sizes), seeds)])
    counts = df.select(F.posexplode(F.array(*buckets)).alias("draw", "bucket")).groupBy("draw", "bucket").count()
    earlier = F.sum("count").over(Window.partitionBy("draw").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    last = (counts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).where(F.col("earlier") < needed[F.col("draw")])
            .groupBy("draw").agg(F.max("bucket").alias("bucket")).collect())
    within = reduce(or_, [buckets[row["draw"]] <= row["bucket"] for row in last], F.lit(False))
    return df.where(within).select(*key).checkpoint()


def sample_exact(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly without replacement, repeatable for the same seed."""
    return df.where(sample_filter(df, n, seed, key))


def sample_disjoint(df: DataFrame, sizes: list[int], seeds: list[int], key: list[str],
                    tag: str = "sample_id") -> DataFrame:
    """Successive samples sharing no row, tagged 1, 2, ... in ``tag``.

    Sample ``i`` is drawn uniformly from the rows no earlier sample took.
    """
    if len(sizes) != len(seeds):
        raise ValueError("sizes and seeds must have the same length")
    taken: Column = F.lit(False)
    parts = []
    for i, (n, seed) in enumerate(zip(sizes, seeds), start=1):
        rest = df.where(~taken)
        chosen = sample_filter(rest, n, seed, key)
        parts.append(rest.where(chosen).withColumn(tag, F.lit(i).cast("int")))
        taken = taken | chosen
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(tag, *df.columns)
