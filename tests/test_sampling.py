"""Exact samples: size, repeatability, independence from partitioning, disjointness."""

import pytest
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import sampling
from stockyard.operators.sampling import SampleSizeError, sample_disjoint, sample_exact, sample_filter, sample_pool
from stockyard.plans.augmentation import augment_quotes, quotes_with_identity, sample_quotes, with_identity


def keyed(spark, n=5000):
    # identical rows on purpose: the key, not the content, tells occurrences apart
    return spark.range(n).select(F.col("id"), (F.col("id") % 7).alias("v"))


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_exact_size_repeatable_and_partition_free(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BOUNDARY_ROWS", 50)
    df = keyed(spark)
    first = ids(sample_exact(df, 1234, 11, ["id"]))
    assert len(first) == 1234 and len(set(first)) == 1234
    assert ids(sample_exact(df.repartition(7), 1234, 11, ["id"])) == first
    assert ids(sample_exact(df.coalesce(1), 1234, 11, ["id"])) == first
    assert ids(sample_exact(df, 1234, 12, ["id"])) != first


def test_matches_brute_force_rank(spark):
    df = keyed(spark, 800)
    ranked = df.select("id", sampling.sample_rank(3, ["id"]).alias("h")).collect()
    expected = sorted(r.id for r in sorted(ranked, key=lambda r: (r.h, r.id))[:100])
    assert ids(sample_exact(df, 100, 3, ["id"])) == expected


def test_edges_and_errors(spark):
    df = keyed(spark, 50)
    assert ids(sample_exact(df, 0, 1, ["id"])) == []
    assert ids(sample_exact(df, 50, 1, ["id"])) == list(range(50))
    with pytest.raises(SampleSizeError):
        sample_exact(df, 51, 1, ["id"])


def test_disjoint_samples(spark):
    df = keyed(spark, 3000)
    out = sample_disjoint(df, [500, 1000], [1, 2], ["id"])
    by_sample = {i: ids(out.where(F.col("sample_id") == i)) for i in (1, 2)}
    assert len(by_sample[1]) == 500 and len(by_sample[2]) == 1000
    assert not set(by_sample[1]) & set(by_sample[2])
    with pytest.raises(SampleSizeError):
        sample_disjoint(df, [2000, 1500], [1, 2], ["id"])


@pytest.mark.parametrize("sizes", [(200, 300), (0, 40), (40, 0), (1500, 1500)])
def test_pool_gives_the_same_samples_as_the_table(spark, sizes):
    df = keyed(spark, 3000)
    pool = sample_pool(df, sizes, (1, 2), ["id"])
    assert pool.count() <= 2 * sizes[0] + sizes[1] + 50
    taken = F.lit(False)
    for n, seed in zip(sizes, (1, 2)):
        chosen = sample_filter(df.where(~taken), n, seed, ["id"])
        assert ids(pool.where(~taken & sample_filter(pool.where(~taken), n, seed, ["id"]))) == ids(df.where(~taken & chosen))
        taken = taken | chosen


def test_augment_quotes_passes_over_the_quotes_three_times(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(row):
        seen.add(1)
        return row

    quotes = spark.range(2000).select(counted.asNondeterministic()("id").alias("row"), *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.QUOTES.fields])
    assert augment_quotes(quotes, (20, 30), key=["row"]).where("sampled").count() == 50
    assert seen.value == 3 * 2000
    for sizes in ((2001, 1), (1500, 501), (-1, 5)):
        with pytest.raises(SampleSizeError):
            augment_quotes(quotes, sizes, key=["row"])


def test_augment_quotes(spark):
    rows = [("T", 1.0, 2.0, 1.0, 2.0, 10.0, None, "NYSE", "N", "S", "I") for _ in range(40)]
    quotes = spark.createDataFrame(rows, "ticker string, open double, close double, low double, high double, "
                                         "volume double, date date, exchange string, name string, sector string, "
                                         "industry string")
    out = augment_quotes(with_identity(quotes), (5, 10), (1, 2), 1.1)
    counts = {(r.dataset, r.sampled): r["count"] for r in out.groupBy("dataset", "sampled").count().collect()}
    assert counts == {(1, False): 40, (1, True): 5, (2, False): 40, (2, True): 10}
    scaled = out.where("sampled").select("open", "volume").distinct().collect()
    assert [(round(r.open, 9), round(r.volume, 9)) for r in scaled] == [(1.1, 11.0)]


def test_augment_quotes_tags_rows_in_compiled_code(spark):
    quotes = spark.range(100).select("id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.QUOTES.fields])
    plan = augment_quotes(quotes, (5, 10), key=["id"])._jdf.queryExecution().executedPlan().toString()
    generate = next(line for line in plan.splitlines() if "Generate explode" in line)
    assert "xxhash64" not in generate and "lambda" not in generate


def test_sample_does_not_depend_on_file_layout(spark, small_folder, scratch):
    drawn = []
    for files in (1, 4):
        folder = f"{scratch}/{files}"
        for table in ("stock_prices", "stock_listings"):
            spark.read.parquet(f"{small_folder}/{table}.parquet").repartition(files).write.parquet(f"{folder}/{table}.parquet")
        drawn.append(sorted(map(str, sample_quotes(quotes_with_identity(spark, folder), 300, 1).collect())))
    assert len(drawn[0]) == 300 and drawn[0] == drawn[1]


def test_augment_quotes_draws_the_full_sizes(spark):
    quotes = spark.range(620_000).selectExpr(
        "concat('T', id % 900) ticker", "double(id) open", "double(id) close", "1D low", "2D high", "10D volume",
        "date'2017-01-03' date", "'NYSE' exchange", "'N' name", "'S' sector", "'I' industry")
    out = augment_quotes(with_identity(quotes)).where("sampled").groupBy("dataset").count()
    assert {r.dataset: r["count"] for r in out.collect()} == {1: 200_000, 2: 400_000}
