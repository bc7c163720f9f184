"""Splitting words into the pieces that byte-pair merging yields, in one pass from left to right.

An Aho-Corasick automaton holds all pieces. As it moves over a word, its output links list the pieces
that end at each position, and the position keeps the one with which the merged form of the prefix
ends: the piece that merging leaves apart from the last piece before it. That is a Viterbi pass in
which "best" means "merged first", so the pieces equal those of merging pair by pair, and the number
of pieces of every prefix comes with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick

NEVER = float("inf")


class Segmenter:
    """``rank(a, b)``: how early two neighbours merge, the lower the earlier; ``NEVER`` if they do not.

    A character in no piece stands alone.
    """

    def __init__(self, pieces: Iterable[str], rank: Callable[[str, str], float]):
        self.rank, self.apart = rank, {}
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Pair by pair; used on at most two pieces at a time."""
        parts, rank = list(text), self.rank
        ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
        while ranks and (first := min(ranks)) < NEVER:
            at = ranks.index(first)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1], parts[at])
            if at < len(ranks):
                ranks[at] = rank(parts[at], parts[at + 1])
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging their joined text gives these two pieces; ``left`` is empty at the start."""
        if len(self.apart) > 500_000:
            self.apart.clear()
        known = self.apart[left, right] = self.merge(left + right) == [piece for piece in (left, right) if piece]
        return known

    def last_pieces(self, word: str) -> list[str]:
        """For every prefix of ``word``, from one character on, the last of its pieces."""
        last: list[str | None] = [None] * (len(word) + 1)
        last[0], apart = "", self.apart
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is None:
                before = end + 1 - len(piece)
                left = last[before]
                if left is None:  # a character in no piece
                    left = last[before] = word[before - 1]
                known = apart.get((left, piece))
                if known or known is None and self._stay_apart(left, piece):
                    last[end + 1] = piece
        return [piece or word[i] for i, piece in enumerate(last[1:])]

    def pieces(self, word: str) -> list[str]:
        last, end, out = self.last_pieces(word), len(word), []
        while end:
            out.append(last[end - 1])
            end -= len(out[-1])
        return out[::-1]

    def prefix_counts(self, word: str) -> list[int]:
        """The number of pieces of every prefix, the empty one first."""
        counts = [0]
        for end, piece in enumerate(self.last_pieces(word), 1):
            counts.append(counts[end - len(piece)] + 1)
        return counts


class Remembered(dict):
    """Results of ``find`` by argument, found on first use; forgets all when ``LIMIT`` are held.

    Long arguments, such as a text without spaces, rarely come again and are not kept.
    """

    LIMIT, LONGEST = 400_000, 64

    def find(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        if len(self) >= self.LIMIT:
            self.clear()
        value = self.find(key)
        if len(key) <= self.LONGEST:
            self[key] = value
        return value
