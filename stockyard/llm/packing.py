"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents are tokenised where they lie; only lengths and checksums travel on. The
pieces are dealt evenly into groups, and each group is packed by bin completion: the
largest remaining piece opens a sequence, the undominated ways to fill the rest are
tried best first, and branches that waste more than the best packing so far are cut.
"""

from __future__ import annotations

import bisect
import itertools
import math
import os
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm import pretokens

VOCABULARY = "byte_bpe_50k.json"
PIECES_PER_GROUP = 100_000


class _KnownIds(dict):
    """Little-endian ids by pre-token; a missing one is merged from its bytes.

    The merging runs in tiktoken with the vocabulary of ``tokenizer``, in which a
    token's id is its rank; for single pre-tokens it is several times as fast.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        byte_of = {c: b for b, c in enumerate(pretokens.byte_letters())}
        special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in tokenizer.get_vocab().items()
                 if token not in special}
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = _as_bytes(self.merge(piece))
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenIds:
    """Token ids of texts as bytes, remembering up to ``remembered`` distinct pre-tokens."""

    def __init__(self, path: str, remembered: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = pretokens.special_splitter(self.tokenizer)
        self.known, self.remembered = _KnownIds(self.tokenizer), remembered

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, as the tokenizers library gives them."""
        if len(self.known) > self.remembered:
            self.known.clear()
        if not pretokens.is_usual(text) or (self.special is not None and self.special.search(text)):
            return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.known.__getitem__, pretokens.SPACED.findall(text)))


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; all but the first have full length."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


_encoders: dict[str, TokenIds] = {}


def tokenised_pieces(docs: DataFrame, capacity: int, end_id: int, folder: str | None, vocabulary: str) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32."""
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary)
        if path not in _encoders:
            _encoders[path] = TokenIds(path)
        encoder, end = _encoders[path], _as_bytes([end_id])
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, pieces = [], []
                for i, text in enumerate(part.column("text")):
                    ids = encoder.encode(text.as_py() or "") + end
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        rows.append(i)
                        pieces.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                number, start, length, crc = zip(*pieces, strict=True)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(rows)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        tokenise, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                  "piece int, start long, length long, ids_crc32 long")


def _reachable(lengths: list[int], counts: list[int], room: int) -> list[int]:
    """Bit sets of the sums up to ``room`` that the first 0, 1, 2, ... of ``lengths`` can make."""
    sums, within = [1], (1 << room + 1) - 1
    for length, count in zip(lengths, counts, strict=True):
        made, left, together = sums[-1], min(count, room // length), 1
        while left:
            together = min(together, left)
            made |= made << together * length
            left -= together
            together *= 2
        sums.append(made & within)
    return sums


def _fillings(lengths: list[int], counts: list[int], sums: list[int], total: int) -> Iterator[tuple[int, ...]]:
    """All ways to make ``total``, those with the largest pieces first."""
    if not total:
        yield ()
        return
    for at in range(bisect.bisect_right(lengths, total, hi=len(sums) - 1) - 1, -1, -1):
        if not sums[at + 1] >> total & 1:
            return
        length = lengths[at]
        for times in range(min(counts[at], total // length), 0, -1):
            if sums[at] >> total - times * length & 1:
                for rest in _fillings(lengths, counts, sums[:at + 1], total - times * length):
                    yield (length,) * times + rest


def _is_dominated(filling: tuple[int, ...], counts: np.ndarray, lengths: int, room: int) -> bool:
    """Whether a piece left out could take the place of none, one or several in ``filling`` and waste no more.

    ``lengths`` is the bit set of the lengths in ``counts``.
    """
    single = several = 0
    for length in filling:
        several |= (single | several) << length
        single |= 1 << length
    spare = lengths & ~sum(1 << length for length, used in Counter(filling).items() if counts[length] == used)
    smaller = single | several | 1
    return bool(spare & several) or any(spare & smaller << more for more in range(1, room - sum(filling) + 1))


def completions(counts: np.ndarray, room: int, looked_at: int = 16) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with pieces of the lengths in ``counts``, least waste first.

    A single piece dominates any pieces that fit in its place, so an exact single
    comes alone; then follow exact pairs, and then fillings of any number of pieces.
    The first filling always has the least waste possible; of the alternatives to it,
    ``looked_at`` are examined.
    """
    if room <= 0 or counts[room]:
        yield (room,) if room > 0 else ()
        return
    here = np.flatnonzero(counts[:room + 1])
    if not len(here):
        yield ()
        return
    rest = room - here
    for a in here[(counts[rest] > (rest == here)) & (here >= rest)][::-1].tolist():
        yield a, room - a
    lengths, numbers = here.tolist(), counts[here].tolist()
    sums = _reachable(lengths, numbers, room)
    bits = int.from_bytes(np.packbits(counts[:room + 1] > 0, bitorder="little").tobytes(), "little")
    possible = (total for total in range(room, 0, -1) if sums[-1] >> total & 1)
    others = (filling for total in possible for filling in _fillings(lengths, numbers, sums, total))
    for filling in itertools.islice(others, looked_at):
        if (len(filling) != 2 or sum(filling) < room) and not _is_dominated(filling, counts, bits, room):
            yield filling


def plan_sequences(lengths: np.ndarray, capacity: int, budget: int = 20_000, width: int = 4) -> list[tuple[int, ...]]:
    """Lengths per sequence, covering all of ``lengths`` with as few sequences as found.

    Depth-first over the first ``width`` completions of each sequence. The first descent
    takes the best fit everywhere; further ones revise its last choices while ``budget``
    steps remain and the packing is not yet proven optimal by the total length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    total = int(lengths.sum())
    fewest = math.ceil(total / capacity)
    best: list[tuple[int, ...]] | None = None
    stack: list[tuple[int, list | None]] = []
    taken: list[tuple[int, ...]] = []
    left, wasted, steps = len(lengths), 0, 0
    top = capacity

    def best_fillings(start: int, stop: int) -> list[tuple[int, ...]]:
        counts[top] -= 1
        found = [(top, *rest) for rest in itertools.islice(completions(counts, capacity - top), start, stop)]
        counts[top] += 1
        return found

    def take(filling: tuple[int, ...], others: list[tuple[int, ...]] | None) -> None:
        nonlocal left, wasted
        for length in filling:
            counts[length] -= 1
        taken.append(filling)
        stack.append((top, others))
        left -= len(filling)
        wasted += capacity - sum(filling)

    while True:
        while left and (best is None or wasted < len(best) * capacity - total):
            while not counts[top]:
                top -= 1
            take(best_fillings(0, 1)[0], None)
            steps += 1
        if not left and (best is None or len(taken) < len(best)):
            best = list(taken)
            if len(best) <= fewest:
                return best
        # Return to the last sequence that still has another filling to try.
        while stack:
            top, others = stack.pop()
            filling = taken.pop()
            for length in filling:
                counts[length] += 1
            left += len(filling)
            wasted -= capacity - sum(filling)
            steps += 1
            if steps >= budget + 2 * len(lengths):
                return best or []
            if others is None:
                others = best_fillings(1, width)
            if others:
                take(others[0], others[1:])
                break
        else:
            return best or []


def pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Give every piece of one group its sequence number within the group and its offset there."""
    pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
    lengths = pieces["length"].to_numpy()
    next_of = np.searchsorted(lengths, np.arange(capacity + 1))
    sequence, offset = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    for number, filling in enumerate(plan_sequences(lengths, capacity)):
        at = 0
        for length in filling:
            row = next_of[length]
            next_of[length] += 1
            sequence[row], offset[row] = number, at
            at += length
    return pieces.assign(sequence_id=sequence, offset=offset)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, folder: str | None = None,
                   vocabulary: str = VOCABULARY, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Pack every text of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; null and empty texts hold
    ``end_id`` alone. Only documents longer than ``capacity`` are cut, and only their
    first piece may be shorter. Returns one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset. Repeated rows are packed each time;
    an empty table gives no rows. Groups hold about ``pieces_per_group`` pieces, so
    each task packs a bounded number and wastes at most part of one sequence more.
    """
    pieces = tokenised_pieces(docs, capacity, end_id, folder, vocabulary).checkpoint()
    groups = max(1, round(pieces.count() / pieces_per_group))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        packed = pack_group(group, capacity)
        packed["sequence_id"] = packed["sequence_id"] * groups + packed["group"]
        return packed[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return dealt.groupBy("group").applyInPandas(
        pack, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
