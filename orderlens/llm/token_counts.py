"""Exact token counts of texts, and of every prefix of a text, for a byte-level BPE tokenizer.

Within a word, dynamic programming gives the count of every prefix (see ``segmenter``). Counts of whole
words add up, so any question about a cut text is answered from stored counts, without encoding again.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import packed, read_table, with_columns
from orderlens.llm.segmenter import NEVER, Remembered, Segmenter

# The words of byte-level BPE: endings after an apostrophe, then letters, digits or signs with the space before them.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CONTRACTIONS = ("'re", "'ve", "'ll")
BLANK_END = regex.compile(r"\s+\Z")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TokenCounter(Remembered):
    """The tokens of words, as a tokenizer file (tokenizers' JSON, byte-level BPE) defines them.

    Characters newer than the tokenizer library's Unicode tables may be split from their neighbours.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer without normalizer is needed")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        order = {pair: at for at, pair in enumerate(merges)}
        self.segmenter = Segmenter(spec["model"]["vocab"], lambda a, b: order.get((a, b), NEVER))
        self.signs = byte_characters()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("(" + "|".join(special) + ")") if special else None
        self.words = regex.compile(WORDS)

    def find(self, word: str) -> int:
        return self.prefixes(word)[-1]

    def prefixes(self, word: str) -> list[int]:
        return self.segmenter.prefix_counts("".join([self.signs[b] for b in word.encode()]))

    def split(self, text: str) -> tuple[list[str], list[int]]:
        """The words and special strings of ``text``, and the tokens of each."""
        if self.special is None or not self.special.search(text):
            words = self.words.findall(text)
            return words, [*map(self.__getitem__, words)]
        words, counts = [], []
        for at, part in enumerate(self.special.split(text)):
            found = [part] if at % 2 else self.words.findall(part)
            words += found
            counts += [1] if at % 2 else map(self.__getitem__, found)
        return words, counts


class PrefixTable:
    """Answers for one text: tokens of any prefix, and the longest prefix within a budget."""

    def __init__(self, counter: TokenCounter, text: str):
        self.counter, self.text = counter, text
        self.words, counts = counter.split(text)
        self.tokens = [0, *accumulate(counts)]

    @cached_property
    def ends(self) -> list[int]:
        return [0, *accumulate(map(len, self.words))]

    def count(self, end: int) -> int:
        """Tokens of ``text[:end]``, as if it were encoded by itself."""
        at = bisect_right(self.ends, end) - 1
        blank = BLANK_END.search(self.text[self.ends[max(at - 2, 0)] : end])
        if blank:  # white space at the end of a text is one word
            start = end - len(blank[0])
            return (self.count(start) if start else 0) + self.counter[blank[0]]
        if self.ends[at] == end:
            return self.tokens[at]
        word, cut = self.words[at], end - self.ends[at]
        if word in CONTRACTIONS and cut == 2:  # an apostrophe and one letter are two words
            return self.tokens[at] + 2
        if self.counter.special is not None and self.counter.special.fullmatch(word):
            start = max(at - 1, 0)  # a cut special string is ordinary text and may join the word before it
            return self.tokens[start] + sum(self.counter.split(self.text[self.ends[start] : end])[1])
        return self.tokens[at] + self.counter.prefixes(word)[len(word[:cut].encode())]

    def cut(self, budget: int) -> int:
        """The length of the longest prefix of at most ``budget`` tokens."""
        if self.tokens[-1] <= budget:
            return len(self.text)
        over = bisect_right(self.tokens, budget)  # words before this one fit
        end = self.ends[min(over + 1, len(self.words))]
        while end and self.count(end) > budget:
            end -= 1
        return end


def with_token_counts(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``cut_chars``, the longest prefix within ``budget`` tokens.

    No begin or end tokens are counted; a special string in a text is one token. A null or empty text
    has none. Texts are read whole. Other columns pass through; the two added ones replace columns of
    the same name.
    """
    added = ["n_tokens", "cut_chars"]
    rows = packed(docs, added)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        counter = TokenCounter(definition.value)
        for batch in batches:
            totals, cuts = [], []
            for text in batch.column(1).to_pylist():
                table = PrefixTable(counter, text or "")
                totals.append(table.tokens[-1])
                cuts.append(table.cut(budget))
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.array(cuts, pa.int64())], names=["_row", *added])

    return rows.mapInArrow(count, with_columns(rows, "n_tokens long, cut_chars long")).select("_row.*", *added)


def document_token_counts(spark: SparkSession, base_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
