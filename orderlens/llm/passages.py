"""Removal of long passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

A passage is repeated when ``width`` consecutive words of it also start anywhere else. The corpus is
its own reference, and every document is factored against all of it:

* The reference is indexed by content, not by document. Each window of ``width`` words belongs to
  the smallest hash among its ``ANCHOR``-word sequences, its anchor, so equal windows always meet at
  the same anchor, and no document is compared with documents it shares nothing with.
* Consecutive windows with one anchor form a factor. A factor that recurs as a whole is repeated
  text and is settled in one step, however long its copies are.
* At factor boundaries, where a copy begins, ends or was edited, factors with the same anchor differ.
  There every single window is looked up.

A fixed-size filter of repeated anchors keeps factors of unique text, the greater part of most
corpora, from being sent at all. It may let some through, never hold any back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import packed, read_table, row_key, stored, with_columns
from orderlens.llm.word_arrays import mixed, window_hashes, window_minima, word_blocks

ANCHOR = 8
FILTER_SHARDS, SHARD_BITS = 64, 1 << 21  # 16 MB in all


class Factors:
    """The factors of a block of texts: runs of windows that share an anchor, one array item each."""

    def __init__(self, words, width: int):
        short = min(ANCHOR, width)
        self.windows = mixed(window_hashes(words.hash, width))
        anchors = window_minima(mixed(window_hashes(words.hash, short)), width - short + 1)
        n = len(self.windows)
        inside = words.row[:n] == words.row[width - 1 : width - 1 + n]  # else it reaches into the next text
        self.at = np.flatnonzero(inside)
        self.windows, anchors, rows = self.windows[self.at], anchors[self.at], words.row[self.at]
        first_word = np.searchsorted(words.row, np.arange(words.rows))
        position = self.at - first_word[rows]
        new = np.ones(len(self.at), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
        begins = np.flatnonzero(new)
        run_start = begins[np.cumsum(new) - 1] if len(begins) else begins
        new |= (np.arange(len(self.at)) - run_start) % width == 0  # at most width windows, so two cover all words
        self.begin = np.flatnonzero(new)
        self.size = np.diff(np.append(self.begin, len(self.at)))
        self.anchor, self.row, self.start = anchors[self.begin], rows[self.begin], position[self.begin]
        last = self.begin + self.size - 1
        self.content = mixed(self.windows[self.begin] * np.uint64(3) + mixed(self.windows[last] + self.size.astype(np.uint64)))
        # A factor can repeat a window within itself, as in a word said forty times.
        self.loops = np.zeros(len(self.begin), bool)
        factor = np.cumsum(new) - 1
        for shift in range(1, width):
            same = np.flatnonzero(self.windows[shift:] == self.windows[:-shift])
            self.loops[factor[same][factor[same] == factor[same + shift]]] = True


def _filter_bits(anchors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """An anchor's shard of the filter, and its three bits there."""
    again = mixed(anchors + np.uint64(1))
    size = np.uint64(SHARD_BITS)
    return (anchors >> np.uint64(58)).astype(np.int64), [(x % size).astype(np.int64) for x in (anchors, again, again >> np.uint64(32))]


def _repeated_anchor_filter(docs: DataFrame, width: int) -> dict[int, bytes]:
    def count(batches):
        for batch in batches:
            for words in word_blocks(batch.column(0)):
                factors = Factors(words, width)
                found, n = np.unique(np.concatenate([factors.anchor, factors.anchor[factors.loops]]), return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["anchor", "n"])

    def shards(batches):
        bits = np.zeros((FILTER_SHARDS, SHARD_BITS // 8), np.uint8)
        for batch in batches:
            shard, places = _filter_bits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            for place in places:
                np.bitwise_or.at(bits, (shard, place >> 3), (1 << (place & 7)).astype(np.uint8))
        used = np.flatnonzero(bits.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array([bits[i].tobytes() for i in used], pa.binary())], names=["shard", "bits"])

    repeated = docs.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    by_shard = repeated.select("anchor").repartition(FILTER_SHARDS, F.shiftrightunsigned("anchor", 58))
    out: dict[int, np.ndarray] = {}
    for shard, bits in by_shard.mapInArrow(shards, "shard long, bits binary").toLocalIterator():
        own = np.frombuffer(bits, np.uint8)
        out[shard] = out[shard] | own if shard in out else own
    return {shard: bits.tobytes() for shard, bits in out.items()}


def repeated_spans(docs: DataFrame, width: int = 35) -> DataFrame:
    """``key``, ``spans``: per document row with repeated text, the word ranges that repeat.

    ``docs`` has ``key`` (see ``corpus.row_key``) and ``text``. A span is a struct of ``start`` and
    ``size``: that many windows of ``width`` words, one from each word from ``start`` on.
    """
    known = docs.sparkSession.sparkContext.broadcast(_repeated_anchor_filter(docs, width))

    def factors_of(batches):
        table = np.zeros((FILTER_SHARDS, SHARD_BITS // 8), np.uint8)
        for shard, bits in known.value.items():
            table[shard] = np.frombuffer(bits, np.uint8)
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_blocks(batch.column(1)):
                f = Factors(words, width)
                shard, places = _filter_bits(f.anchor)
                keep = np.ones(len(f.anchor), bool)
                for place in places:
                    keep &= (table[shard, place >> 3] >> (place & 7)) & 1 == 1
                keep = np.flatnonzero(keep)
                inner = np.repeat(f.begin[keep] - np.cumsum(f.size[keep]) + f.size[keep], f.size[keep]) + np.arange(f.size[keep].sum())
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(f.size[keep])).astype(np.int32), f.windows[inner].view(np.int64))
                columns = [keys[words.first_row + f.row[keep]], f.start[keep], f.anchor[keep].view(np.int64), f.content[keep].view(np.int64), f.loops[keep]]
                yield pa.record_batch([*map(pa.array, columns), lists], names=["key", "start", "anchor", "content", "loops", "windows"])

    factors = stored(
        docs.select("key", "text").mapInArrow(factors_of, "key long, start long, anchor long, content long, loops boolean, windows array<long>"),
        "factors",
    )
    contents = stored(
        factors.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("teller")),
        "factor-contents",
    )
    edited = contents.groupBy("anchor").agg((F.count("*") > 1).alias("edited")).where("edited")
    judged = stored(contents.join(edited, "anchor", "left"), "judged-contents")

    whole = factors.join(judged.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    whole = whole.select("key", "start", F.size("windows").cast("long").alias("size"))

    # Single windows: all of a factor that stands alone, and one copy of those that recur.
    doubtful = judged.where(F.col("edited") | (F.col("copies") == 1)).select("anchor", "content", "copies", "teller", "edited")
    asked = factors.join(doubtful, ["anchor", "content"]).where(
        (F.col("edited") | F.col("loops")) & (F.struct("key", "start") == F.col("teller"))
    )
    windows = stored(
        asked.select("key", "start", (F.col("copies") == 1).alias("open"), F.posexplode("windows").alias("shift", "window")), "boundary-windows"
    )
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    partial = windows.where("open").join(twice, "window").select("key", (F.col("start") + F.col("shift")).alias("start"), F.lit(1).cast("long").alias("size"))
    return whole.union(partial).groupBy("key").agg(F.collect_set(F.struct("start", "size")).alias("spans"))


def without_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: its words outside repeated passages.

    Every word covered by a repeated window goes, in all places where it occurs, the first included.
    Kept words are joined by one space. Texts under ``width`` words, blank and null ones lose nothing;
    a null text has no words and the empty ``kept_text``. A row that occurs twice repeats itself
    whole. All other columns pass through, whatever their names; the three added ones replace
    columns of the same name.
    """
    added = ["n_words", "n_removed", "kept_text"]
    keyed = packed(docs, added, row_key().alias("_key"))
    spans = repeated_spans(keyed.select(F.col("_key").alias("key"), F.col("_text").alias("text")), width)
    matched = keyed.join(spans.withColumnRenamed("key", "_key"), "_key", "left").select("_row", "_text", "spans")

    def cut(batches):
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            offsets, values = batch.column(2).offsets.to_numpy(), batch.column(2).values
            starts, sizes = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                words, lo, hi = (text or b"").split(), offsets[i], offsets[i + 1]
                n_words.append(len(words))
                if hi > lo:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, starts[lo:hi], 1)
                    np.add.at(depth, starts[lo:hi] + sizes[lo:hi] + width - 1, -1)
                    words = [words[j] for j in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["_row", *added],
            )

    schema = with_columns(matched, "n_words long, n_removed long, kept_text string")
    return matched.mapInArrow(cut, schema).select("_row.*", *added)


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 words that also occur elsewhere, and a
    SHA-256 digest of the text left without them."""
    kept = without_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
