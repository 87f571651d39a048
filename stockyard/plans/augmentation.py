"""Enlarge quotes for scaling runs with seeded, disjoint samples scaled by a factor.

Sampling needs a unique identity per row occurrence; identical quote rows are
still different occurrences. :func:`with_identity` numbers them for that purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.sampling import sample_disjoint, sample_exact, sample_filter, sample_pool
from stockyard.plans.preparation import QUOTE_COLUMNS, prepare_quotes
from stockyard.sources.files import read_csv, write_csv
from stockyard.sources.tables import read_listings, read_prices

ROW_IDENTITY = ["hash_a", "hash_b", "copy"]
SCALED = ["open", "close", "low", "high", "volume"]


def with_identity(quotes: DataFrame) -> DataFrame:
    """``quotes`` with columns that tell its row occurrences apart: two hashes of all columns, and a copy number.

    The identity comes from the content alone, so it does not depend on how the
    table is stored. Equal rows are counted before they are numbered, which keeps a
    row with very many copies from gathering in one task.
    """
    counted = quotes.groupBy(*quotes.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(
        *quotes.columns, F.xxhash64(*quotes.columns).alias("hash_a"), F.xxhash64(F.lit(1), *quotes.columns).alias("hash_b"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def quotes_with_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared quotes of a data folder with the columns of :func:`with_identity`.

    Drawing samples reads them several times, so they are prepared once and checkpointed.
    """
    return with_identity(prepare_quotes(read_prices(spark, folder), read_listings(spark, folder))).checkpoint()


def sample_quotes(quotes: DataFrame, n: int, seed: int, key: list[str] = ROW_IDENTITY) -> DataFrame:
    """Exactly ``n`` quote rows drawn uniformly without replacement; repeatable for a seed."""
    return sample_exact(quotes, n, seed, key).select(*QUOTE_COLUMNS)


def sample_quotes_disjoint(quotes: DataFrame, sizes=(200_000, 400_000), seeds=(1, 2),
                           key: list[str] = ROW_IDENTITY) -> DataFrame:
    """Successive disjoint samples tagged ``sample_id`` 1, 2, ...; sample i is uniform over the rest."""
    tagged = sample_disjoint(quotes, list(sizes), list(seeds), key)
    return tagged.select("sample_id", *QUOTE_COLUMNS)


def augment_quotes(quotes: DataFrame, sizes=(200_000, 400_000), seeds=(1, 2), factor: float = 1.1,
                   key: list[str] = ROW_IDENTITY) -> DataFrame:
    """One enlarged dataset per size: every quote once (``sampled`` false) plus its scaled sample.

    Datasets are not cumulative; the samples share no row occurrence. The samples
    are predicates, so all datasets come from one pass over ``quotes``: each row
    emits one copy per dataset plus a scaled copy for the sample that took it.
    The predicates are found in a pool of keys that takes two passes, however many samples there are.
    """
    pool = sample_pool(quotes, sizes, seeds, key)
    taken = F.lit(False)
    tags = []
    for i, (n, seed) in enumerate(zip(sizes, seeds), start=1):
        chosen = sample_filter(pool.where(~taken), n, seed, key)
        in_sample = ~taken & chosen
        tags.append(F.struct(F.lit(i).alias("dataset"), F.lit(False).alias("sampled")))
        tags.append(F.when(in_sample, F.struct(F.lit(i).alias("dataset"), F.lit(True).alias("sampled"))))
        taken = taken | in_sample
    # built before the explode and filtered after it, so that the predicates run as compiled code
    tagged = quotes.select(*QUOTE_COLUMNS, F.array(*tags).alias("_tags"))
    copies = tagged.select(*QUOTE_COLUMNS, F.explode("_tags").alias("_tag")).where(F.col("_tag").isNotNull())
    scaled = {c: F.when(F.col("_tag.sampled"), F.col(c) * F.lit(factor)).otherwise(F.col(c)) for c in SCALED}
    out = copies.withColumns(scaled)
    return out.select(F.col("_tag.dataset").cast("int").alias("dataset"), F.col("_tag.sampled").alias("sampled"),
                      *QUOTE_COLUMNS)


def write_augmented(augmented: DataFrame, path: str, mode: str | None = None) -> DataFrame:
    """Write each dataset as its own CSV folder with a header, in one pass; returns the files read back."""
    write_csv(augmented, path, mode, partition_by=("dataset",))
    return read_csv(augmented.sparkSession, path, augmented.schema).select(augmented.columns)
