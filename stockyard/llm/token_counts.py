"""Exact token counts of texts under a byte-pair vocabulary with word ends.

Distinct pre-tokens are laid end to end in one array of symbol ids. Every round
finds each sequence's lowest-ranked adjacent pair and merges all of its places at
once, for all sequences together; a sequence without a mergeable pair is done and
its surviving symbols are its tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockyard.llm import pretokens

VOCABULARY = "word_bpe_49k.json"
_NONE = np.int64(1 << 40)


class MergeTable:
    """Merge ranks of a vocabulary as sorted arrays, and the merging of many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        letters = pretokens.byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], dtype=np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.byte_of = {c: b for b, c in enumerate(letters)}

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty word."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        counts = sizes.copy()
        while len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.full(len(symbols), _NONE)
            ranks[:-1][known] = self.ranks[at[known]]
            firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(ranks, firsts)
            spread = np.repeat(lowest, np.diff(np.r_[firsts, len(symbols)]))
            places = np.flatnonzero((ranks == spread) & (ranks < _NONE))
            if not len(places):
                break
            # In a run of overlapping places (as in "aaa") only every second one merges.
            starts = np.r_[True, np.diff(places) != 1]
            run_start = places[np.maximum.accumulate(np.where(starts, np.arange(len(places)), 0))]
            places = places[(places - run_start) % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            np.subtract.at(counts, owner[places], 1)
            keep = np.repeat(lowest < _NONE, np.diff(np.r_[firsts, len(symbols)]))
            keep[places + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


class _KnownCounts(dict):
    """Token counts by pre-token; a missing one counts as 0 and is noted for later."""

    def __init__(self):
        super().__init__()
        self.missing: list[str] = []

    def __missing__(self, word: str) -> int:
        self.missing.append(word)
        return 0


class TokenCounter:
    """Counts the tokens of texts, remembering up to ``remembered`` distinct pre-tokens."""

    def __init__(self, path: str, remembered: int = 500_000):
        self.tokenizer, self.table = Tokenizer.from_file(path), MergeTable(path)
        self.special = pretokens.special_splitter(self.tokenizer)
        self.known, self.remembered = _KnownCounts(), remembered

    def _pieces(self, text: str) -> list[str]:
        if pretokens.is_usual(text):
            return pretokens.WORDS.findall(text.lower())
        letters = self.table.byte_of
        return [bytes(letters[c] for c in piece).decode("utf-8", "surrogateescape")
                for piece in pretokens.library_pieces(self.tokenizer, text)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, exactly as the tokenizers library counts them."""
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        totals, noted = np.zeros(len(texts), dtype=np.int64), [0]
        for i, text in enumerate(texts):
            parts = [text]
            if self.special is not None and "<|" in text:
                parts = self.special.split(text)
                totals[i] = len(parts) - 1
            totals[i] += sum(sum(map(known.__getitem__, self._pieces(part))) for part in parts)
            noted.append(len(known.missing))
        if known.missing:
            new = list(dict.fromkeys(known.missing))
            counts = self.table.count([piece.encode("utf-8", "surrogateescape") for piece in new])
            known.update(zip(new, counts.tolist(), strict=True))
            sums = np.r_[0, np.cumsum([known[word] for word in known.missing])]
            totals += np.diff(sums[noted])
            known.missing.clear()
        return totals


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, limit: int = 2048, folder: str | None = None,
                 vocabulary: str = VOCABULARY) -> DataFrame:
    """Token and byte counts of every text in ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).
    Null counts as the empty text: 0 bytes and 0 tokens. Special tokens written out
    inside a text count as one token each. Repeated rows are counted each time.
    ``folder`` holds the vocabulary file on every executor; default TOKENIZER_DIR.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary)
        counter = _counters.setdefault(path, None) or TokenCounter(path)
        _counters[path] = counter
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [text or "" for text in part.column("text").to_pylist()]
                tokens = counter.count(texts)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array(tokens, pa.int64()), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
