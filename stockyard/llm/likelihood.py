"""Masked pseudo-likelihood of documents under a bidirectional window network.

Every word is hidden in turn and predicted from the two words on either side; the
log-probabilities of a document's words add up to its score. The network is trained
here, in numpy, on all words of the corpus. It reaches a word by going down a binary
tree whose leaves are the words: at each node the context decides between left and
right, so the probabilities of all words add up to one at the cost of a few nodes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm import text_arrays

WIDTH = 16
_OFFSETS = (-2, -1, 1, 2)
_BLOCK = 1 << 20
#: Nodes of so many levels from the root have many words below them, and are summed as one matrix product.
_TOP_LEVELS = 7


def vocabulary_size(docs: DataFrame) -> int:
    """Number of word ids, which grows with the cube root of all text, as words are hashed to ids."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 64 + round(32 * size ** (1 / 3))


def _words(texts: pa.Array, n_ids: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, the id of every word, and each row's first word."""
    for row, data, rows in text_arrays.blocks(texts, _BLOCK):
        starts, ends, firsts = text_arrays.word_bounds(data, rows, text_arrays.NON_SPACE)
        yield row, (text_arrays.word_hashes(data, starts, ends) % np.uint64(n_ids)).astype(np.int32), firsts


def word_counts(docs: DataFrame, n_ids: int) -> np.ndarray:
    """How often the words of each id occur in all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids, dtype=np.int64)
        for batch in batches:
            for _, words, _ in _words(batch.column("text"), n_ids):
                total += np.bincount(words, minlength=n_ids)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["id", "n"])

    found = docs.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, dtype=np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


@dataclass
class WindowNetwork:
    """All weights as rows of one table: word vectors, tree nodes, and a matrix for each neighbour position.

    Word ``w`` is leaf ``w + n_ids`` of a tree in which node ``i`` has the children
    ``2 i`` and ``2 i + 1``. The word vector after the last stands for the ends of a text.
    """

    n_ids: int
    weights: np.ndarray

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word vectors, nodes and position matrices, as views of the weights."""
        vectors, nodes, positions = np.split(self.weights, [self.n_ids + 1, 2 * self.n_ids + 1])
        return vectors, nodes, positions.reshape(len(_OFFSETS), WIDTH, WIDTH)

    def hidden(self, stream: np.ndarray) -> np.ndarray:
        """What the neighbours say about each word of ``stream`` but the first two and last two."""
        vectors, _, positions = self.parts()
        near, n = vectors.take(stream, axis=0), len(stream) - 4
        state = np.tanh(sum(near[2 + k:2 + k + n] @ matrix for k, matrix in zip(_OFFSETS, positions, strict=True)))
        state[:, -1] = 1  # the last weight of a node is its bias
        return state

    def paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes above each word, from the lowest (0 past the root), and the turns taken: 1 right, -1 left, 0 none."""
        steps = (words[:, None] + np.int32(self.n_ids)) >> np.arange((2 * self.n_ids - 1).bit_length(), dtype=np.int32)
        return steps[:, 1:], np.where(steps[:, 1:] > 0, 2 * (steps[:, :-1] & 1) - 1, 0).astype(np.float32)

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Log-probability of each word of ``stream`` given its neighbours, 0 for ends; without the first two and last two."""
        found = np.zeros(len(stream) - 4)
        real = np.flatnonzero(stream[2:-2] != self.n_ids)
        nodes, turns = self.paths(stream[2:-2][real])
        against = -turns * np.matmul(self.parts()[1].take(nodes, axis=0), self.hidden(stream)[real][:, :, None])[:, :, 0]
        surprise = np.maximum(against, 0) + np.log(1 + np.exp(-np.abs(against)))
        found[real] = -(surprise * np.abs(turns)).sum(axis=1)
        return found


def first_network(counts: np.ndarray, seed: int = 7) -> WindowNetwork:
    """An untrained network that gives each word its share of ``counts``, one added to each, in any context."""
    n_ids = len(counts)
    below = np.r_[np.zeros(n_ids), counts + 1.0]
    high = n_ids
    while high > 1:
        low = (high + 1) // 2
        below[low:high] = below[2 * low:2 * high:2] + below[2 * low + 1:2 * high:2]
        high = low
    network = WindowNetwork(n_ids, np.zeros((2 * n_ids + 1 + len(_OFFSETS) * WIDTH, WIDTH), np.float32))
    vectors, nodes, positions = network.parts()
    random = np.random.default_rng(seed)
    vectors[:] = random.normal(0, 0.5, vectors.shape)
    positions[:] = random.normal(0, 0.5 / np.sqrt(WIDTH), positions.shape)
    nodes[1:, -1] = np.log(below[3::2] / below[2::2])
    return network


def _group_sums(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted ``keys``, the sums of their ``rows`` and their numbers."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(rows, starts, axis=0), np.diff(np.r_[starts, len(keys)])


def train_network(start: WindowNetwork, stream: np.ndarray, rate: float = 0.15) -> tuple[WindowNetwork, np.ndarray]:
    """Take ``start`` once through ``stream``; returns the new network and how often each row of weights was used.

    Every row of weights has its own step size, which shrinks with the gradients it has seen.
    There are at least about 500 steps, unless these would hold fewer than 64 words each.
    """
    batch = min(8192, max(64, len(stream) // 512))
    network = WindowNetwork(start.n_ids, start.weights.copy())
    vectors, nodes, positions = network.parts()
    seen = np.full(len(network.weights), 1e-8, np.float32)
    uses = np.zeros(len(network.weights), np.int64)

    def step(rows: np.ndarray, gradients: np.ndarray, n: np.ndarray | int) -> None:
        seen[rows] += np.einsum("ij,ij->i", gradients, gradients) / WIDTH
        network.weights[rows] += gradients * (rate / np.sqrt(seen[rows]))[:, None]
        uses[rows] += n

    for at in range(2, len(stream) - 2, batch):
        part = stream[at - 2:at + batch + 2]
        n = len(part) - 4
        state = network.hidden(part)
        order = np.argsort(part[2:-2], kind="stable")
        order = order[:np.searchsorted(part[2:-2], network.n_ids, sorter=order)]
        path, turns = network.paths(part[2:-2][order])
        above, told = nodes.take(path, axis=0), state[order]
        miss = turns / (1 + np.exp(turns * np.matmul(above, told[:, :, None])[:, :, 0]))
        back = np.zeros_like(state)
        back[order] = np.matmul(miss[:, None, :], above)[:, 0]
        back *= 1 - state ** 2
        near, moved = vectors.take(part, axis=0), np.zeros((len(part), WIDTH), np.float32)
        turned = np.empty_like(positions)
        for k, offset in enumerate(_OFFSETS):
            here = slice(2 + offset, 2 + offset + n)
            moved[here] += back @ positions[k].T
            turned[k] = near[here].T @ back
        high = max(0, path.shape[1] - _TOP_LEVELS)
        for level in range(high):
            step(*_group_sums(path[:, level] + (network.n_ids + 1), miss[:, level, None] * told))
        top = np.zeros((len(order), 1 << _TOP_LEVELS), np.float32)
        np.put_along_axis(top, path[:, high:], miss[:, high:], axis=1)
        numbers = np.bincount(path[:, high:].ravel(), minlength=top.shape[1])
        rows = 1 + np.flatnonzero(numbers[1:])
        step(rows + network.n_ids + 1, (top.T @ told)[rows], numbers[rows])
        order = np.argsort(part, kind="stable")
        step(*_group_sums(part[order], moved[order]))
        step(np.arange(2 * network.n_ids + 1, len(seen)), turned.reshape(-1, WIDTH), n)
    return network, uses


def _between_ends(words: np.ndarray, firsts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of all rows with two end marks before, between and after them, and where each word stands."""
    rows = len(firsts) - 1
    at = np.arange(len(words)) + 2 * np.repeat(np.arange(1, rows + 1), np.diff(firsts))
    stream = np.full(len(words) + 2 * rows + 2, end, np.int32)
    stream[at] = words
    return stream, at


def word_shards(docs: DataFrame, n_ids: int, shards: int) -> DataFrame:
    """The word ids of all ``docs`` (doc_id, text), dealt by document into about ``shards`` rows.

    Two end marks stand before, between and after the documents of a shard. What a
    shard holds depends on the documents alone, not on how the table is partitioned.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, firsts in _words(batch.column("text"), n_ids):
                found = [words[a:b].tobytes() for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("shard").slice(row, len(found)), pa.array(found, pa.binary())],
                                                 names=["shard", "words"])

    def join(shard: pa.Table) -> pa.Table:
        ends = np.full(2, n_ids, np.int32).tobytes()
        texts = sorted((text for text in shard.column("words").to_pylist() if text), key=lambda text: (zlib.crc32(text), text))
        return pa.table({"words": pa.array([ends + b"".join(text + ends for text in texts)], pa.binary())})

    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), "text")
    return dealt.mapInArrow(encode, "shard long, words binary").groupBy("shard").applyInArrow(join, "words binary")


def train_pass(shards: DataFrame, start: WindowNetwork) -> WindowNetwork:
    """Train on every word of ``shards``, each from ``start``, and average each row of weights by its uses."""
    shared = shards.sparkSession.sparkContext.broadcast(start)
    names = [f"w{i}" for i in range(WIDTH)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("words"):
                learned, uses = train_network(shared.value, np.frombuffer(shard.as_buffer(), np.int32))
                rows = np.flatnonzero(uses)
                change = (learned.weights[rows] - shared.value.weights[rows]) * uses[rows, None]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(uses[rows]), *[
                    pa.array(c, pa.float32()) for c in change.T.astype(np.float32)]], names=["row", "uses", *names])

    learned = shards.mapInArrow(learn, ", ".join(["row long, uses long", *[f"{name} float" for name in names]]))
    sums = learned.groupBy("row").agg(*[F.sum(name).alias(name) for name in ["uses", *names]]).toArrow()
    weights = start.weights.copy()
    if sums.num_rows:
        change = np.stack([sums[name].to_numpy() for name in names], axis=1) / sums["uses"].to_numpy()[:, None]
        weights[sums["row"].to_numpy()] += change.astype(np.float32)
    return WindowNetwork(start.n_ids, weights)


def train(docs: DataFrame, passes: int = 1, words_per_shard: int = 4_000_000) -> WindowNetwork:
    """Learn from all texts of ``docs`` (doc_id, text): first the counts of every word, then their contexts.

    The network sees every word of the corpus in each of the ``passes``. Shards of about
    ``words_per_shard`` words are learned side by side and combined after each pass.
    """
    n_ids = vocabulary_size(docs)
    counts = word_counts(docs, n_ids)
    network = first_network(counts)
    shards = word_shards(docs, n_ids, max(1, round(int(counts.sum()) / words_per_shard))).checkpoint()
    for _ in range(passes):
        network = train_pass(shards, network)
    return network


def score_likelihood(docs: DataFrame, model: WindowNetwork) -> DataFrame:
    """Pseudo-likelihood of every whole text in ``docs`` (doc_id, text).

    Returns doc_id, n_words, log_likelihood (sum over the words, natural logarithm) and
    per_word (their mean). Words stand between white space, A-Z lower-cased. Null and
    empty texts have no words, a sum of 0 and a null mean. Each row gives one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, firsts in _words(batch.column("text"), shared.value.n_ids):
                stream, at = _between_ends(words, firsts, shared.value.n_ids)
                found = np.concatenate([shared.value.log_probabilities(stream[i:i + 8196])
                                        for i in range(0, len(stream) - 4, 8192)] or [np.zeros(0)])
                n, sums = np.diff(firsts), np.diff(np.r_[0, np.cumsum(found[at - 2])][firsts])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(n)), pa.array(n, pa.int64()), pa.array(sums, pa.float64()),
                    pa.array(sums / np.maximum(n, 1), pa.float64(), mask=n == 0)],
                    names=["doc_id", "n_words", "log_likelihood", "per_word"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, log_likelihood double, per_word double")
