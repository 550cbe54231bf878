"""Words of UTF-8 texts as NumPy arrays: spans and stable 64-bit hashes.

A span's hash is a polynomial in its bytes modulo 2**64, taken from one
running sum over the text, so every word, word beginning or word ending
costs one subtraction and one product.  Equal bytes have equal hashes in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True

# 0 white space, 1 letters and digits (and all of non-ASCII text), 2 other signs
KINDS = np.full(256, 2, np.uint8)
KINDS[_SPACES] = 0
KINDS[128:] = 1
for _first, _last in (b"09", b"AZ", b"az"):
    KINDS[_first : _last + 1] = 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(binary).to_pylist()]


def pieces(text: bytes, size: int = _PIECE) -> Iterator[np.ndarray]:
    """The text as byte arrays of about ``size``, cut only at white space."""
    data = np.frombuffer(text, np.uint8)
    while len(data) > size:
        before = np.flatnonzero(_SPACES[data[:size]])
        if len(before):
            end = int(before[-1]) + 1
        else:
            after = np.flatnonzero(_SPACES[data[size:]])
            end = size + int(after[0]) + 1 if len(after) else len(data)
        yield data[:end]
        data = data[end:]
    yield data


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs between white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACES[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def token_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters and digits and of other signs."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = KINDS[data]
    turns = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    starts = np.concatenate(([0], turns))
    ends = np.concatenate((turns, [len(data)]))
    filled = kinds[starts] != 0
    return starts[filled], ends[filled]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        steps = np.full(size + 1, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


class SpanHasher:
    """Hashes of any spans of one byte array."""

    def __init__(self, data: np.ndarray):
        size = max(_PIECE, 1 << (len(data)).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word (a run between ASCII white space), in order."""
    found = [SpanHasher(data)(*word_spans(data)) for data in pieces(text)]
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingle_hashes(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        total = total * np.uint64(0x9DDFEA08EB382D69) + words[place : place + len(total)]
    return np.unique(mixed(total))
