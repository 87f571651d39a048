"""Finding and removing benchmark passages in training text.

All benchmark items go into one generalised suffix automaton over words. Each
document streams its words through it, which gives at every word the length of the
longest passage ending there that also stands in some item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm import text_arrays

WINDOW = 10
#: The automaton is broadcast; a benchmark with more words than this must be given in parts.
MOST_ITEM_WORDS = 5_000_000


class SuffixAutomaton:
    """All passages of a list of word sequences, with the items that hold them."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._mark(items)

    def _extend(self, last: int, word: int) -> int:
        step, link, length = self.next, self.link, self.length
        if word in step[last]:
            target = step[last][word]
            if length[target] == length[last] + 1:
                return target
            return self._split(last, word, target)
        state = len(length)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while last >= 0 and word not in step[last]:
            step[last][word] = state
            last = link[last]
        if last >= 0:
            target = step[last][word]
            link[state] = target if length[target] == length[last] + 1 else self._split(last, word, target)
        return state

    def _split(self, last: int, word: int, target: int) -> int:
        """Part the passages of ``target`` that also end elsewhere into a state of their own."""
        copy = len(self.length)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _mark(self, items: list[tuple[str, list[int]]]) -> None:
        """Note at each state the items whose windows end there."""
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= self.window:
                    state = self.holding(state, self.window)
                    self.items.setdefault(state, set()).add(name)
            if words and len(words) < self.window:
                self.short.setdefault(state, []).append((len(words), name))
        # The nearest state, itself included, whose suffixes hold a whole short item.
        self.short_from = [-1] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.short_from[state] = state if state in self.short else self.short_from[self.link[state]]

    def holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by occurring windows, in order of their ends, and the items they come from."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = size = 0
        for i, word in enumerate(words):
            while word not in self.next[state] and state:
                state = self.link[state]
                size = self.length[state]
            if word not in self.next[state]:
                continue
            state, size = self.next[state][word], size + 1
            if size >= self.window:
                spans.append((i + 1 - self.window, i + 1))
                found |= self.items.get(self.holding(state, self.window), set())
            at = self.short_from[state]
            while at > 0:
                for length, name in self.short[at]:
                    if length <= size:
                        spans.append((i + 1 - length, i + 1))
                        found.add(name)
                at = self.short_from[self.link[at]]
        return spans, found


@dataclass
class Matcher:
    """The automaton with the hashed vocabulary that keeps most text away from it."""

    automaton: SuffixAutomaton
    words: np.ndarray
    pairs: np.ndarray
    least: int

    @classmethod
    def of(cls, items: list[tuple[str, str]], window: int) -> Matcher:
        """Build from (item id, text) rows; texts without words take no part."""
        hashed = text_arrays.text_hashes([text for _, text in items])
        if sum(map(len, hashed)) > MOST_ITEM_WORDS:
            raise ValueError(f"the benchmark has over {MOST_ITEM_WORDS} words; run it in parts")
        words = np.unique(np.concatenate([*hashed, np.empty(0, np.uint64)]))
        numbered = [np.searchsorted(words, h) for h in hashed]
        pairs = np.unique(np.concatenate([*(_pairs(n) for n in numbered), np.empty(0, np.int64)]))
        automaton = SuffixAutomaton([(name, n.tolist()) for (name, _), n in zip(items, numbered, strict=True)], window)
        sizes = [len(n) for n in numbered if len(n)]
        return cls(automaton, words, pairs, min([window, *sizes]))

    def runs(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers, and bounds of the runs in which every adjacent pair stands in some item.

        A window can only lie inside such a run, so the automaton need not see the rest.
        """
        if not len(self.words) or not len(hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        numbers = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[numbers] == hashes
        joined = np.zeros(len(hashes), dtype=bool)
        if len(self.pairs):
            both = np.flatnonzero(known[:-1] & known[1:])
            keys = (numbers[both] << 32) | numbers[both + 1]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            joined[both + 1] = self.pairs[at] == keys
        joined[firsts[firsts < len(hashes)]] = False
        starts = np.flatnonzero(known & ~joined)
        goes_on = np.r_[joined[1:], False]
        ends = np.flatnonzero(known & ~goes_on) + 1
        long = ends - starts >= self.least
        return numbers, starts[long], ends[long]


def _pairs(numbers: np.ndarray) -> np.ndarray:
    return (numbers[:-1].astype(np.int64) << 32) | numbers[1:]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as disjoint ones in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _share_matcher(docs: DataFrame, benchmark: DataFrame, window: int) -> Broadcast[Matcher]:
    items = [(str(r.item_id), r.text or "") for r in benchmark.select("item_id", "text").filter(
        F.col("item_id").isNotNull()).distinct().collect()]
    return docs.sparkSession.sparkContext.broadcast(Matcher.of(items, window))


def _scan(matcher: Matcher, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, list, list]]:
    """For runs of rows: the first row, words and hit words per row, items met, and byte spans."""
    for row, data, rows in text_arrays.blocks(texts):
        starts, ends, firsts = text_arrays.word_bounds(data, rows, text_arrays.WORD_CHARS)
        numbers, run_starts, run_ends = matcher.runs(text_arrays.word_hashes(data, starts, ends), firsts)
        n = len(rows) - 1
        hit, met, spans = np.zeros(n, np.int64), [[] for _ in range(n)], [[] for _ in range(n)]
        owners = np.searchsorted(firsts, run_starts, side="right") - 1
        for owner, start, end in zip(owners.tolist(), run_starts.tolist(), run_ends.tolist(), strict=True):
            found, names = matcher.automaton.match(numbers[start:end].tolist())
            for a, b in _merge(found):
                hit[owner] += b - a
                spans[owner].append((int(starts[start + a] - rows[owner]), int(ends[start + b - 1] - rows[owner])))
            met[owner] += names
        yield row, np.diff(firsts), hit, met, spans


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each text in ``docs`` (doc_id, text) lie in passages of ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
    A passage is ``window`` consecutive words of an item, or a whole shorter item.
    Returns doc_id, n_words, n_hit (words inside any passage), items (ids of the items
    met, sorted as strings) and spans (byte ranges of the hit words, end exclusive).
    Null texts have no words, items without words match nothing, rows with a null
    item_id are left out, and repeated items count once. Every document row gives one.
    """
    shared = _share_matcher(docs, benchmark, window)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, hit, met, spans in _scan(shared.value, batch.column("text")):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(hit)), pa.array(words, pa.int64()), pa.array(hit),
                    pa.array([sorted(set(names)) for names in met], pa.list_(pa.string())),
                    pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], pa.list_(span))],
                    names=["doc_id", "n_words", "n_hit", "items", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        match, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_hit long, "
               "items array<string>, spans array<struct<start: bigint, end: bigint>>")


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """``text`` without the byte ranges ``spans``; a line break stands where each was."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"\n".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in its own columns.

    Every passage found by :func:`contamination` is cut out of its text. A document
    with more than ``most_coverage`` of its words in such passages is dropped whole.
    Documents that hold no passage come back unchanged, null texts included.
    """
    shared = _share_matcher(docs, benchmark, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            for row, words, hit, _, spans in _scan(shared.value, batch.column("text")):
                part = batch.slice(row, len(hit))
                touched = np.flatnonzero(hit)
                if len(touched):
                    texts = part.column("text").to_pylist()
                    for i in touched.tolist():
                        texts[i] = _without(texts[i].encode(), spans[i])
                    part = part.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))
                    part = part.filter(pa.array(hit <= most_coverage * words))
                yield part

    return docs.mapInArrow(clean, docs.schema)
