"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two similar texts must share some of their rarest n-grams. Each document therefore
offers only a prefix of its n-grams, rarest first. Where the estimated number of
candidates is high it offers a longer prefix and in return demands that a partner
shares several of its n-grams, not just one.

Large groups of similar texts are joined without comparing all their pairs: every
shared n-gram first links its documents to a few of them, and only documents that are
then still in different components are compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm import text_arrays
from stockyard.llm.components import components
from stockyard.llm.id_joins import filter_by_id

#: Cells of the table of n-gram frequencies. It only orders n-grams; results don't depend on it.
CELLS = 1 << 19
#: Longs in the parity bitmap that bounds how far two sets differ.
BITMAP = 32
FOLDS = 4
#: Documents of each n-gram that all its others are compared with first. In a group whose members are
#: only partly similar to any one of them, a single hub would leave many apart.
HUBS = 3
#: N-grams with more holders than this get all ``HUBS``, others one. It changes the cost, not the result.
MANY_HOLDERS = 16
MOST_MATCHES = 4
#: Weight of checking one candidate against reading one posting.
_CHECK_COST = 4.0


def ngrams(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, hashes of all word n-grams, and each row's first n-gram.

    A text with fewer than ``words`` words has its whole word sequence as its only one.
    """
    for row, data, rows in text_arrays.blocks(texts):
        starts, ends, firsts = text_arrays.word_bounds(data, rows, text_arrays.NON_SPACE)
        hashes = text_arrays.word_hashes(data, starts, ends)
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(firsts))
        left = firsts[owner + 1] - np.arange(len(hashes))
        sizes = np.diff(firsts)
        start = (left >= words) | ((sizes[owner] < words) & (np.arange(len(hashes)) == firsts[owner]))
        at = np.flatnonzero(start)
        total = hashes[at]
        for k in range(1, words):
            more = left[at] > k
            total[more] = text_arrays.mix(total[more] + np.uint64(k)) + hashes[at[more] + k]
        yield row, text_arrays.mix(total).view(np.int64), np.r_[0, np.cumsum(start)][firsts]


def frequency_levels(docs: DataFrame, words: int) -> np.ndarray:
    """Estimated frequency class (0 rare, then by powers of two) of the n-grams in each cell, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for _, found, _ in ngrams(batch.column("text"), words):
                total += np.bincount(found & (CELLS - 1), minlength=CELLS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(total[met])], names=["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    usual = np.median(counts)
    above = (counts - usual) / (1 + 4 * np.sqrt(usual))
    return np.log2(np.maximum(above, 1)).astype(np.uint8)


def _prefix(levels: np.ndarray, percent: int) -> tuple[int, int]:
    """(length, matches) of the prefix of a set whose n-grams have these ordered levels.

    Similar sets share at least ``least`` n-grams, so they share ``matches`` of them
    within prefixes that leave out ``least - matches``. The choice has the lowest
    estimated cost: postings to read, and candidates to check that meet that often.
    """
    n = len(levels)
    least = -(-percent * n // 100)
    read = np.cumsum(np.exp2(levels[:n - least + MOST_MATCHES]))
    matches = min(range(1, min(MOST_MATCHES, least) + 1), key=lambda m: read[n - least + m - 1] * (1 + _CHECK_COST / m))
    return n - least + matches, matches


def signatures(docs: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per row: size and digest of its n-gram set, the prefix it offers, matches it demands, parity bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, firsts in ngrams(batch.column("text"), words):
                sizes, digests, prefixes, matches, bitmaps = [], [], [], [], []
                for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                    grams = np.unique(found[start:end])
                    level = shared.value[grams & (CELLS - 1)]
                    order = np.argsort(level, kind="stable")
                    length, demanded = _prefix(level[order], percent) if len(grams) else (0, 1)
                    odd = np.bincount((grams >> 40) & (64 * BITMAP - 1), minlength=64 * BITMAP).astype(np.uint8) & 1
                    sizes.append(len(grams))
                    digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                    prefixes.append(grams[order[:length]])
                    matches.append(demanded)
                    bitmaps.append(np.packbits(odd).view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(sizes)), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())), pa.array(matches, pa.int32()),
                    pa.array(bitmaps, pa.list_(pa.int64()))],
                    names=["doc_id", "n", "digest", "prefix", "matches", "bitmap"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n int, digest binary, prefix array<bigint>, "
              "matches int, bitmap array<bigint>")


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The n-gram sets (id, grams) of the documents listed in ``ids``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, firsts in ngrams(batch.column("text"), words):
                grams = [np.unique(found[a:b]) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(grams)), pa.array(grams, pa.list_(pa.int64()))], names=["id", "grams"])

    wanted = filter_by_id(docs.select("doc_id", "text"), ids.select(F.col("id").alias("doc_id")), "left_semi")
    return wanted.mapInArrow(
        gather, f"id {docs.schema['doc_id'].dataType.simpleString()}, grams array<bigint>")


def _could_link(differing: Column, percent: int) -> Column:
    """Whether the sizes of a pair leave room for the wanted similarity if ``differing`` n-grams are in one set only."""
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & (differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))


def _differing_bits() -> Column:
    """Bits in which the bitmaps of a pair differ: at most the number of n-grams in one set only."""
    return F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, bits: total + bits)


def _folded() -> list[Column]:
    """The bitmap folded to ``FOLDS`` longs, which bound the difference too, only less closely."""
    return [F.aggregate(F.slice("bitmap", 1 + i * BITMAP // FOLDS, BITMAP // FOLDS), F.lit(0).cast("long"),
                        lambda total, bits: total.bitwiseXOR(bits)).alias(f"fold{i}") for i in range(FOLDS)]


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole n-gram sets are similar enough; bitmaps and sets of other documents stay where they are."""
    pairs = pairs.checkpoint()
    met = filter_by_id(nodes.select("id", "n", "bitmap"), pairs.select(F.explode(F.array("a", "b")).alias("id")), "left_semi", ("id",))

    def side(name: str) -> DataFrame:
        return met.select(*[F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in met.columns])

    likely = pairs.join(side("b"), "b").join(side("a"), "a").filter(_could_link(_differing_bits(), percent)).select("a", "b").checkpoint()
    if likely.isEmpty():
        return likely
    ids = likely.select(F.explode(F.array("a", "b")).alias("id"))
    sets = _sets(docs, ids, words).checkpoint()
    both = likely.join(sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - common
    return both.filter(common * 100 >= union * percent).select("a", "b").distinct()


def _with_hubs(every: DataFrame) -> DataFrame:
    """The postings (id, gram, ...) of n-grams that several documents offer, with each n-gram's hubs.

    Hubs are the documents that come first in as many random orders; n-grams with few holders get one.
    """
    shared = every.groupBy("gram").agg(F.count("*").alias("documents")).filter("documents > 1")
    postings = every.join(shared, "gram").checkpoint()
    first = [F.min(F.struct(F.xxhash64(F.lit(i), "id"), F.struct("id", "n").alias("hub")))["hub"] for i in range(HUBS)]
    hubs = postings.groupBy("gram").agg(F.array(*first).alias("hubs"))
    wanted = F.when(F.col("documents") > MANY_HOLDERS, HUBS).otherwise(1)
    return postings.join(hubs, "gram").withColumn("hubs", F.slice("hubs", F.lit(1), wanted)).checkpoint()


def _star_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each n-gram's documents paired with those of its hubs whose n-gram sets are of similar size."""
    met = postings.select("id", F.col("n").alias("n_a"), F.explode("hubs").alias("hub")).select(
        "id", "n_a", F.col("hub.id").alias("hub"), F.col("hub.n").alias("n_b"))
    return met.filter((F.col("id") != F.col("hub")) & _could_link(F.lit(0), percent)).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _cross_pairs(postings: DataFrame, nodes: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components that share as many prefix n-grams as either demands.

    Of two such documents at least one is outside the component of the n-gram's first hub,
    so only those outside are joined with all; a large component is never joined with itself.
    Pairs with a hub were compared before, so hubs and n-grams without two other holders are left out.
    """
    postings = postings.filter((F.col("documents") > F.size("hubs") + 1) & ~F.array_contains("hubs.id", F.col("id")))
    parts = nodes.select("id", *_folded()).join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    hub_parts = found.select(F.col("id").alias("hub_id"), F.col("component").alias("hub_component"))
    placed = postings.withColumn("hub_id", F.get("hubs", F.lit(0))["id"]).drop("hubs", "documents").join(hub_parts, "hub_id", "left").join(
        parts, "id").withColumn("outside", F.col("component") != F.coalesce("hub_component", "hub_id"))
    columns = ["id", "n", "matches", "component", *[f"fold{i}" for i in range(FOLDS)]]
    a = placed.filter("outside").select("gram", *[F.col(c).alias(f"{c}_a") for c in columns])
    b = placed.select("gram", "outside", *[F.col(c).alias(f"{c}_b") for c in columns])
    differing = sum((F.bit_count(F.col(f"fold{i}_a").bitwiseXOR(F.col(f"fold{i}_b"))) for i in range(FOLDS)), F.lit(0))
    fits = ((F.col("component_a") != F.col("component_b")) & (~F.col("outside") | (F.col("id_a") < F.col("id_b")))
            & _could_link(differing, percent))
    met = a.alias("a").join(b.alias("b"), (F.col("a.gram") == F.col("b.gram")) & fits)
    return met.groupBy(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).agg(
        F.count("*").alias("shared"), F.first(F.least("matches_a", "matches_b")).alias("demanded")).filter(
        "shared >= demanded").select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by n-gram similarity, for every row of ``docs`` (doc_id, text).

    Words stand between white space, A-Z lower-cased; a text's set holds its distinct
    ``words``-word n-grams, or its whole word sequence if it has fewer words. Two
    documents link when their sets' intersection is at least ``percent`` % of the union.
    Returns doc_id, n_shingles (set size) and component_id, the smallest doc_id that
    links lead to. Null, empty and blank texts have no n-grams and link with nothing.
    Rows that share a doc_id are placed by their own texts and may be joined through
    the shared id; rows without a doc_id take part in no links.
    """
    signed = signatures(docs, frequency_levels(docs, words), words, percent).checkpoint()
    filled = signed.filter("n > 0 and doc_id is not null")
    groups = filled.groupBy("digest").agg(F.min("doc_id").alias("id")).checkpoint()
    copies = filled.select("doc_id", "digest").join(groups, "digest").filter("doc_id != id")
    nodes = filter_by_id(filled, copies, "left_anti", ("doc_id", "digest")).withColumnRenamed("doc_id", "id")
    postings = _with_hubs(nodes.select("id", "n", "matches", F.explode("prefix").alias("gram")))
    links = _verified(_star_pairs(postings, percent), nodes, docs, words, percent).checkpoint()
    found = components(links)
    more = _verified(_cross_pairs(postings, nodes, found, percent), nodes, docs, words, percent).checkpoint()
    if not more.isEmpty():
        found = components(more.union(found))
    placed = groups.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", "n", "digest").join(placed, "digest", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    dropped = near_duplicates(docs, words, percent).filter("doc_id != component_id")
    return filter_by_id(docs, dropped, "left_anti")
