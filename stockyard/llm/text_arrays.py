"""Numpy views of Arrow text columns: blocks of bytes, word bounds and word hashes.

Text stays in the UTF-8 buffer Arrow delivers. Words are found and hashed with
whole-array arithmetic, so the cost per byte does not depend on Python loops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(is_member) -> np.ndarray:
    """A table of the 256 bytes: which of them ``is_member`` accepts."""
    return np.array([is_member(b) for b in range(256)], dtype=bool)


#: Bytes of words that end at white space.
NON_SPACE = byte_class(lambda b: b != 32 and not 9 <= b <= 13)
#: Bytes of words made of ASCII letters, digits and any non-ASCII characters.
WORD_CHARS = byte_class(lambda b: b >= 128 or 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)
#: Letters among those: ASCII ones and all non-ASCII bytes.
LETTERS = byte_class(lambda b: b >= 128 or 65 <= b <= 90 or 97 <= b <= 122)
#: ASCII capitals to small letters, all other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: A fixed random 64-bit code for each byte, equal for capitals and small letters.
CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES, most_rows: int = 1 << 16) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row bounds) for runs of whole rows of about ``limit`` bytes and at most ``most_rows`` rows.

    Null counts as the empty text. A row longer than ``limit`` forms its own block.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(n, row + most_rows, max(end, row + 1))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, rows: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end positions of the words in ``data``, and each row's first word index."""
    inside = members[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = rows[:-1][rows[:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, rows)


def _powers(n: int, _made: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_made.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _made[name] = np.cumprod(steps, dtype=np.uint64)
    return _made["up"], _made["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, blind to ASCII case and to where the word stands."""
    up, down = _powers(len(data) + 1)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_hashes(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of each text, words being runs of letters, digits and non-ASCII characters."""
    out: list[np.ndarray] = []
    for _, data, rows in blocks(pa.array(texts, type=pa.string())):
        starts, ends, firsts = word_bounds(data, rows, WORD_CHARS)
        hashes = word_hashes(data, starts, ends)
        out += [hashes[firsts[i]:firsts[i + 1]] for i in range(len(rows) - 1)]
    return out
