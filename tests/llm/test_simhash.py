"""Fingerprints and their groups against a plain version that compares all pairs."""

import re

import pytest
import xxhash

from stockyard.llm import simhash


def plain_fingerprint(text: str | None, words: int) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(found[i:i + words]) for i in range(len(found) - words + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                least = min(group[a], group[b])
                if (prints[a] ^ prints[b]).bit_count() <= distance and (group[a], group[b]) != (least, least):
                    group[a] = group[b] = least
                    changed = True
    return group


@pytest.mark.parametrize("words", [1, 3, 5])
def test_fingerprints_and_groups(odd_docs, words):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    expected = {i: plain_fingerprint(text, words) for i, text in texts.items()}
    got = simhash.similar_fingerprints(odd_docs, words).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == expected
    assert {r.doc_id: r.component_id for r in got} == plain_groups(expected, 3)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"Word{i % 97}" for i in range(5000))
    monkeypatch.setattr(simhash, "PIECE_BYTES", 101)
    assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text, 3)


def test_chains_of_close_fingerprints_in_one_hot_block(spark):
    # 0, 3 more bits, 3 more bits, ...: only neighbours link, and all share most blocks.
    chain = [(1 << 3 * i) - 1 for i in range(9)]
    far = [(1 << 63) | (0b1111 << 4 * i + 20) for i in range(5)]
    prints = dict(enumerate(chain + far))
    frame = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "id long, fingerprint long")
    found = {r.id: r.component for r in simhash._components_of_close(frame, 3).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_groups(prints, 3)


@pytest.mark.parametrize("count", [0, 10**3, 10**6, 10**9, 10**12])
def test_any_number_of_blocks_finds_close_pairs(count):
    blocks = simhash._block_count(count, 3)
    masks = simhash._masks(blocks, 3)
    for flipped in [(0, 1, 2), (0, 31, 63), (15, 16, 48), (62, 63, 5)]:
        change = sum(1 << bit for bit in flipped)
        assert any(change & mask % (1 << 64) == 0 for mask in masks)


def test_empty_table_and_missing_ids(spark, no_docs):
    assert simhash.similar_fingerprints(no_docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, None), (3, "")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in simhash.similar_fingerprints(docs).collect()} == {(None, None), (1, 1), (2, 2), (3, 2)}
