"""The words of many texts as numpy arrays: where they lie, their document, and a 64-bit hash each.

Words are runs of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), unless other separators
are named. Texts are taken whole, straight from Arrow's buffers, about a megabyte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    first_row: int  # of the batch
    rows: int
    data: np.ndarray  # bytes of these rows' texts
    start: np.ndarray  # of each word in data
    end: np.ndarray
    row: np.ndarray  # each word's row, counted from first_row
    hash: np.ndarray


def word_blocks(texts: pa.Array, block_bytes: int = 1 << 20, fold_case: bool = False, separators: np.ndarray = SPACE) -> Iterator[Words]:
    """Blocks of whole texts, of about ``block_bytes`` each; null texts have no words."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        cuts = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if fold_case:
            part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
        yield _words(first, last - first, part, cuts, separators)
        first = last


def _words(first: int, rows: int, data: np.ndarray, cuts: np.ndarray, separators: np.ndarray) -> Words:
    n = len(data)
    inside = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[cuts] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * powers(INVERSE, n)[start])
    return Words(first, rows, data, start, end, np.searchsorted(cuts, start, "right") - 1, hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, in order; ``len(hashes) - width + 1`` results.

    Widths are put together from powers of two, so the cost grows with log(width).
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, piece, size = None, 0, hashes, 1
    while True:
        if width & size:
            here = piece[done : done + count]
            out = here if out is None else out * np.uint64(pow(BASE, size, 1 << 64)) + here
            done += size
        if done == width:
            return out
        piece = piece[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + piece[size:]
        size *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    count, size = len(values) - width + 1, 1
    if count <= 0:
        return values[:0]
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size : width - size + count])
