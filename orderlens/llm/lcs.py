"""Longest common subsequences, with one bit per item of the first sequence."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np

# Bits kept at once. Longer problems are halved, which takes twice the time and no more memory.
MOST_BITS = 1 << 26


def _rows(a: Sequence[Hashable], b: Sequence[Hashable]) -> Iterator[int]:
    """Row ``j`` has a zero bit ``i`` where ``a[:i + 1]`` has one item more in common with ``b[:j]`` than ``a[:i]`` has.

    A row follows from the last by one addition, so the cost is len(b) * len(a) / 64.
    """
    places: dict[Hashable, int] = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    yield row
    for item in b:
        met = row & places.get(item, 0)
        row = ((row + met) | (row - met)) & full
        yield row


def _common_lengths(a: Sequence[Hashable], b: Sequence[Hashable]) -> np.ndarray:
    """How long the longest common subsequence of ``b`` and each prefix of ``a`` is, the empty one first."""
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(a)]
    return np.append(0, np.cumsum(1 - bits.astype(np.int64)))


def common_positions(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """The positions in ``a`` and ``b`` of one longest common subsequence, in order."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    inner = _inner_positions(a[start : len(a) - end], b[start : len(b) - end])
    ends = [(len(a) - i, len(b) - i) for i in range(end, 0, -1)]
    return [(i, i) for i in range(start)] + [(i + start, j + start) for i, j in inner] + ends


def _inner_positions(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    if len(b) > 1 and len(a) * len(b) > MOST_BITS:
        half = len(b) // 2
        lengths = _common_lengths(a, b[:half]) + _common_lengths(a[::-1], b[:half - 1 : -1])[::-1]
        cut = int(lengths.argmax())
        return _inner_positions(a[:cut], b[:half]) + [(i + cut, j + half) for i, j in _inner_positions(a[cut:], b[half:])]
    rows = list(_rows(a, b))
    i, j, pairs = len(a), len(b), []
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]
