"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

Similar texts share most of their shingles and so most of their fingerprint's bits.
Fingerprints are cut into blocks, a few more than the bits that may differ, so close
ones agree on whole blocks and meet in a join on those; their distance is then checked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import components
from stockyard.llm.text_arrays import LOWER

BITS = 64
SEED = 42
#: Bytes of a long text whose words are held at once.
PIECE_BYTES = 1 << 22
_SPACE = re.compile(rb"[ \t-\r]")


def _shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 of the space-joined shingles of ``text``, repeats included, in runs of bounded size."""
    lower, begin, held = text.translate(LOWER.tobytes()), 0, []
    short = True
    while begin < len(lower):
        space = _SPACE.search(lower, begin + PIECE_BYTES)
        end = space.start() if space else len(lower)
        held += lower[begin:end].split()
        begin = end
        if len(held) >= words:
            shingles = map(b" ".join, zip(*[held[i:] for i in range(words)], strict=False))
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(held) - words + 1)
            held, short = held[len(held) - words + 1:], False
    if short and held:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(held), SEED)], np.uint64)


def fingerprint(text: bytes, words: int = 3) -> int:
    """The fingerprint of one text: bit i is 1 if it is set in over half of the shingle hashes; 0 without words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in _shingle_hashes(text, words):
        for start in range(0, len(hashes), 1 << 16):
            part = hashes[start:start + (1 << 16)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row of ``docs``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _masks(blocks: int, distance: int) -> list[int]:
    """Bit masks (as signed longs) of all choices of ``blocks - distance`` blocks; fingerprints that close agree on one."""
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    bits = [(1 << end) - (1 << start) for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
    masks = [sum(chosen) for chosen in combinations(bits, blocks - distance)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _block_count(fingerprints: int, distance: int) -> int:
    """Blocks to cut into so that unrelated ones of so many fingerprints rarely agree on a choice of blocks.

    Any count above ``distance`` finds all close pairs; more of them mean longer keys, but more keys too.
    """
    blocks = distance + 1
    while blocks < BITS // 4 and BITS * (blocks - distance) // blocks < fingerprints.bit_length() + 5:
        blocks += 1
    return blocks


def _components_of_close(prints: DataFrame, distance: int) -> DataFrame:
    """Components (id, component) of the distinct fingerprints (id, fingerprint) linked by distance.

    Every key shared by several fingerprints first links them to one of them, its hub, if
    that is close. Only those that this leaves in different components are then compared
    with all others of the key, so a large group of near copies is never paired with itself.
    """
    masks = _masks(_block_count(prints.count(), distance), distance)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(masks)])
    keyed = prints.select("id", "fingerprint", F.explode(keys).alias("key"))
    hub = F.min(F.struct(F.xxhash64("id", "key"), "id", "fingerprint"))
    hubs = keyed.groupBy("key").agg(hub.alias("hub"), F.count("*").alias("n")).filter("n > 1")
    met = keyed.join(hubs.select("key", F.col("hub.id").alias("hub"), F.col("hub.fingerprint").alias("hub_print")), "key").checkpoint()

    def close(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance

    near = met.filter((F.col("id") != F.col("hub")) & close("fingerprint", "hub_print"))
    links = near.select(F.col("id").alias("a"), F.col("hub").alias("b"))
    found = components(links)
    placed = (met.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
              .join(found.select(F.col("id").alias("hub"), F.col("component").alias("hub_component")), "hub", "left")
              .withColumn("outside", F.col("component") != F.coalesce("hub_component", "hub")).checkpoint())
    a = placed.filter("outside").select("key", *[F.col(c).alias(f"{c}_a") for c in ("id", "fingerprint", "component")])
    b = placed.select("key", *[F.col(c).alias(f"{c}_b") for c in ("id", "fingerprint", "component")])
    more = a.join(b, "key").filter((F.col("component_a") != F.col("component_b")) & close("fingerprint_a", "fingerprint_b")).select(
        F.col("component_a").alias("a"), F.col("component_b").alias("b")).distinct().checkpoint()
    return found if more.isEmpty() else components(more.union(found.select("id", "component")))


def similar_fingerprints(docs: DataFrame, words: int = 5, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits, for every row of ``docs`` (doc_id, text).

    Words stand between white space, A-Z lower-cased. A text's shingles are all its runs of
    ``words`` words, repeats included, or its whole word sequence if it has fewer. Bit i of the
    fingerprint is 1 if it is set in over half of the shingles' hashes. Two documents link when
    their fingerprints differ in at most ``distance`` bits. Returns doc_id, fingerprint (a signed
    long) and component_id, the smallest doc_id that links lead to. Null, empty and blank texts
    have fingerprint 0 and link like any other. Rows that share a doc_id are placed by their own
    fingerprints; rows without a doc_id take part in no links and have no component.
    """
    signed = fingerprints(docs, words).checkpoint()
    prints = signed.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    found = _components_of_close(prints, distance)
    placed = prints.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return signed.join(placed, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
