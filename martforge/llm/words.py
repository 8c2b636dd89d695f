"""Word hashes of whole Arrow batches, for operators that compare word windows.

Hashes are Rabin-Karp polynomials modulo 2**64 taken from running sums, so one
pass over a batch gives the hash of every word and of every window of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 512 << 10  # larger arrays leave the processor's caches
PIECE = 1 << 20  # values of a long text hashed at once
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# For words without punctuation: every ASCII character but letters and digits.
IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@lru_cache(maxsize=16)
def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``."""
    p = np.full(size, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every pair."""
    size = 1 << max(16, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, size)[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), size)[starts]


def piecewise_hashes(values: Callable[[int, int], np.ndarray], starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """``window_hashes`` of ascending windows, with the values of one piece in
    memory at a time. ``values`` gives those between two places."""
    found = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, int(starts[-1]) + PIECE + 1, PIECE))) if len(starts) else starts
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = int(starts[a]), int(ends[b - 1])
        found[a:b] = window_hashes(values(low, high), starts[a:b] - low, ends[a:b] - low, base)
    return found


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])[: len(x)]]


class Words:
    """The words of a block of texts: ``hashes`` of all, and ``first``, the index
    of each text's first word, with one more entry for the end."""

    def __init__(self, texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = IS_SPACE):
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = ~gaps[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends with its text
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(starts, offsets)
        table = FOLDED_VALUES if fold_case else BYTE_VALUES
        self.hashes = mixed(piecewise_hashes(lambda a, b: table[data[a:b]], starts, ends, BYTE_BASE))

    def rolling(self, size: int) -> np.ndarray:
        """Hash of the window of ``size`` words that starts at each word but the
        last ones; windows may reach into the next text."""
        n = max(0, len(self.hashes) - size + 1)
        at = np.arange(n)
        return mixed(piecewise_hashes(lambda a, b: self.hashes[a:b], at, at + size, WORD_BASE))

    def whole(self, size: int) -> np.ndarray:
        """Whether the window of ``size`` words at each word lies in one text."""
        ends = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self.hashes)) + size <= ends


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``BLOCK_BYTES`` of text; a longer
    text is a block of its own."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Arrow lists of the given lengths over consecutive ``values``."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
