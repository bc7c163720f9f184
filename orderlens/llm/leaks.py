"""Benchmark passages that leaked into a corpus, paraphrases included, by latent semantic retrieval.

Benchmark items are queries against every passage of every document:

* Passages are overlapping runs of words, weighted by TF-IDF over the telling terms of the benchmark; other
  words cannot make a passage look like an item. Texts are read once for the weights and once for these
  terms; all later steps work on the terms and their places.
* A randomised SVD finds the directions in which all passages vary most. It is distributed: each task
  multiplies its own passages, and only sums of a fixed size come together.
* A passage whose direction is near an item's is a candidate. It is aligned with the item by longest common
  subsequence: most of the item's weight in order is a leak, and so is half of it if the answer, the item's
  last sentence, is there too.

Items are taken in blocks of a fixed number, so what tasks receive is bounded for any benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, stored, with_columns
from orderlens.llm.lcs import common_positions
from orderlens.llm.word_arrays import PUNCTUATION, Words, word_blocks

PASSAGE, STRIDE = 32, 16
RANK, SHARDS = 128, 16
NEAR, SURE, LIKELY = 0.4, 0.75, 0.5
RARE, ENOUGH = 1e-4, 8


@dataclass
class Items:
    """A block of benchmark items. Terms are word hashes, in order."""

    ids: list[int]
    words: list[np.ndarray]  # each word's place in terms
    answer: list[int]  # the first word of the last sentence
    terms: np.ndarray

    @classmethod
    def read(cls, rows: list[tuple[int, str]]) -> Items:
        hashes, answers = [], []
        for words in word_blocks(pa.array([text for _, text in rows], pa.string()), separators=PUNCTUATION):
            for i in range(words.rows):
                mine = np.flatnonzero(words.row == i)
                hashes.append(words.hash[mine])
                text = rows[words.first_row + i][1].rstrip()
                ends = [m.end() for m in re.finditer(r"[.!?:\n]\s+", text)]
                before = len(text[: ends[-1]].encode()) if ends else 0
                answers.append(int(np.count_nonzero(words.start[mine] - (words.start[mine][0] if len(mine) else 0) < before)) % max(len(mine), 1))
        terms = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
        return cls([i for i, _ in rows], [np.searchsorted(terms, h) for h in hashes], answers, terms)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)


def item_blocks(benchmark: DataFrame, size: int) -> Iterator[Items]:
    rows = benchmark.where("text is not null").select("item_id", F.lower("text")).toLocalIterator()
    while block := list(islice(rows, size)):
        items = Items.read([tuple(row) for row in block])
        if len(items.terms):
            yield items


def passage_terms(row: np.ndarray, at: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, term and count of every term in a passage, in that order.

    The words at STRIDE * i up to STRIDE * i + PASSAGE of a row are its passage ``row << 32 | i``.
    """
    pairs = []
    for back in range(PASSAGE // STRIDE):
        slot = at // STRIDE - back
        pairs.append(np.stack([row << 32 | slot, term])[:, slot >= 0])
    passage, term = np.concatenate(pairs, axis=1)
    order = np.lexsort((term, passage))
    begin = _changes(passage[order], term[order])
    return passage[order][begin], term[order][begin], np.diff(np.append(begin, len(term)))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _summed(df: DataFrame, cells: int) -> np.ndarray:
    """Adds up the fixed-size arrays that tasks emit as ``shard``, ``part``; shards are summed apart."""

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, part in zip(*(c.to_pylist() for c in batch.columns)):
                sums[shard] = sums.get(shard, 0) + np.frombuffer(part)
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["shard", "part"])

    parts = dict(df.repartition(SHARDS, "shard").mapInArrow(add, "shard long, part binary").collect())
    return np.concatenate([np.frombuffer(parts[i]) if i in parts else np.zeros(n) for i, n in enumerate(_shard_sizes(cells))])


def _shard_sizes(cells: int) -> list[int]:
    return [len(x) for x in np.array_split(np.empty(cells, np.int8), SHARDS)]


def _sharded(total: np.ndarray) -> pa.RecordBatch:
    parts = [x.tobytes() for x in np.array_split(total.ravel(), SHARDS)]
    return pa.record_batch([pa.array(range(SHARDS), pa.int64()), pa.array(parts, pa.binary())], names=["shard", "part"])


def term_weights(docs: DataFrame, items: Items) -> np.ndarray:
    """How telling each term is: the logarithm of its rarity among all words of the corpus."""
    known = items

    def count(batches):
        seen = np.zeros(len(known.terms) + 2)  # then the words not in terms, and all words
        for batch in batches:
            for words in word_blocks(batch.column(0), separators=PUNCTUATION):
                seen[:-1] += np.bincount(known.places(words.hash) % (len(seen) - 1), minlength=len(seen) - 1)
                seen[-1] += len(words.start)
        yield _sharded(seen)

    seen = _summed(docs.select("text").mapInArrow(count, "shard long, part binary"), len(items.terms) + 2)
    return np.log((seen[-1] + 1) / (seen[:-2] + 1)).clip(min=1e-3)


def telling_terms(items: Items, weights: np.ndarray) -> np.ndarray:
    """Terms rarer than ``RARE``, and each item's ``ENOUGH`` rarest, so that no item goes without."""
    telling = weights > np.log(1 / RARE)
    for words in items.words:
        own = np.unique(words)
        telling[own[np.argsort(-weights[own], kind="stable")[:ENOUGH]]] = True
    return telling


def heavy_passages(
    passage: np.ndarray, term: np.ndarray, count: np.ndarray, weight: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Only the passages whose terms weigh ``least`` together; lighter ones cannot hold a part of any item."""
    if not len(passage):
        return passage, term, count
    begin = _changes(passage)
    keep = np.repeat(np.add.reduceat(weight[term], begin) >= least, np.diff(np.append(begin, len(passage))))
    return passage[keep], term[keep], count[keep]


def latent_directions(rows: DataFrame, weights: np.ndarray, least: float, rank: int, rounds: int = 2) -> np.ndarray:
    """The ``rank`` main directions of the TF-IDF passages, as terms x rank, by randomised subspace iteration.

    ``rows`` has ``at`` and ``term``: where in a document its telling terms are. For ``least`` see
    ``heavy_passages``.
    """
    rank = min(rank, len(weights))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(weights), rank)))[0]
    for _ in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast((weights, basis.astype(np.float32)))

        def multiply(batches):
            weight, directions = shared.value
            total = np.zeros(directions.shape)
            for batch in batches:
                for first in range(0, batch.num_rows, 200):
                    found = passage_terms(*_flat(batch.column(0).slice(first, 200), batch.column(1).slice(first, 200)))
                    passage, term, count = heavy_passages(*found, weight, least)
                    if not len(passage):
                        continue
                    begin = _changes(passage)
                    size = np.diff(np.append(begin, len(passage)))
                    value = (np.log1p(count) * weight[term]).astype(np.float32)
                    value /= np.repeat(np.sqrt(np.add.reduceat(value**2, begin)), size)
                    latent = np.add.reduceat(value[:, None] * directions[term], begin, axis=0)
                    order = np.argsort(term, kind="stable")
                    groups = _changes(term[order])
                    back = value[order, None] * latent[np.repeat(np.arange(len(begin)), size)[order]]
                    total[term[order][groups]] += np.add.reduceat(back, groups, axis=0)
            yield _sharded(total)

        moved = _summed(rows.select("at", "term").mapInArrow(multiply, "shard long, part binary"), basis.size)
        basis = np.linalg.qr(moved.reshape(basis.shape) + 1e-9 * basis)[0]
    return basis


def _flat(at: pa.ListArray, term: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy(zero_copy_only=False))
    return row, *(x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (at, term))


def _leaks_of_block(docs: DataFrame, items: Items, rank: int) -> DataFrame:
    weights = term_weights(docs, items)
    telling, known = telling_terms(items, weights), items

    def located(batches):
        for batch in batches:
            for words in word_blocks(batch.column(1), separators=PUNCTUATION):
                places = known.places(words.hash)
                found = np.flatnonzero((places >= 0) & telling[places])
                row = words.row[found]
                at = found - np.searchsorted(words.row, np.arange(words.rows))[row]
                begin = _changes(row)
                ends = pa.array(np.append(begin, len(row)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (at, places[found])]
                yield pa.record_batch([batch.column(0).take(pa.array(words.first_row + row[begin])), *lists], names=["_row", "at", "term"])

    rows = stored(docs.select("_row", "text").mapInArrow(located, with_columns(docs, "at array<int>, term array<int>")), "telling-terms")
    wanted = [words[telling[words]] for words in items.words]
    lengths = [len(words) for words in items.words]
    # The weight that a passage in an item's midst must hold of it for the whole to be a leak.
    needed = np.array([LIKELY / 2 * weights[np.unique(words)].sum() * min(1, PASSAGE / max(size, 1)) for words, size in zip(wanted, lengths)])
    least = float(needed[needed > 0].min())
    basis = latent_directions(rows, weights, least, rank).astype(np.float32)
    queries = np.zeros((len(wanted), basis.shape[1]), np.float32)
    for i, words in enumerate(wanted):
        term, count = np.unique(words, return_counts=True)
        queries[i] = (np.log1p(count) * weights[term]) @ basis[term]
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-12)
    answers = [int(np.count_nonzero(telling[words[:answer]])) for words, answer in zip(items.words, items.answer)]
    shared = docs.sparkSession.sparkContext.broadcast((weights, basis, queries, wanted, answers, lengths, items.ids))

    def search(batches):
        weight, directions, asked, terms_of, answer_of, length_of, ids = shared.value
        member = np.zeros((len(ids), len(weight)), bool)
        for item, terms in enumerate(terms_of):
            member[item, terms] = True
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                row, at, term = _flat(batch.column(1).slice(first, 200), batch.column(2).slice(first, 200))
                passage, own, count = heavy_passages(*passage_terms(row, at, term), weight, least)
                if not len(passage):
                    continue
                begin = _changes(passage)
                size = np.diff(np.append(begin, len(passage)))
                latent = np.add.reduceat((np.log1p(count) * weight[own]).astype(np.float32)[:, None] * directions[own], begin, axis=0)
                near = latent @ asked.T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
                places, items_near = np.nonzero(near >= NEAR)
                ends = np.cumsum(size[places])
                inner = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[places] - ends + size[places], size[places])
                held = weight[own[inner]] * member[np.repeat(items_near, size[places]), own[inner]]
                enough = np.add.reduceat(held, ends - size[places]) >= needed[items_near] if len(ends) else slice(0)
                best: dict[tuple[int, int], tuple] = {}
                for place, item in zip(places[enough], items_near[enough]):
                    doc, slot = divmod(int(passage[begin[place]]), 1 << 32)
                    low, high = np.searchsorted(row, (doc, doc + 1))
                    start, length = slot * STRIDE, length_of[item]
                    low, high = low + np.searchsorted(at[low:high], (start - length, start + PASSAGE + length))
                    leak = matched_part(terms_of[item], answer_of[item], length, term[low:high], at[low:high], weight)
                    if leak and leak > best.get((doc, item), (0.0,)):
                        best[doc, item] = (*leak, float(near[place, item]))
                found = [(first + doc, ids[item], *leak) for (doc, item), leak in best.items()]
                rows, items_found, *measures = zip(*found) if found else ((),) * 5
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items_found, pa.int64()), *(pa.array(x, pa.float64()) for x in measures)]
                yield pa.record_batch(columns, names=["_row", "item_id", "matched", "answer_matched", "cosine"])

    return rows.mapInArrow(search, with_columns(docs, "item_id long, matched double, answer_matched double, cosine double"))


def matched_part(
    wanted: np.ndarray, answer: int, size: int, found: np.ndarray, at: np.ndarray, weight: np.ndarray
) -> tuple[float, float] | None:
    """The share of an item's terms, by weight, found in order, and that of its answer; None if it is no leak.

    ``wanted`` are the item's terms, from ``answer`` on those of its last sentence; ``found`` the terms near the
    passage and ``at`` their places. Matches must lie within twice the item's ``size`` in words.
    """
    own = weight[wanted]
    if own[np.isin(wanted, found)].sum() < LIKELY * own.sum():  # no order of these words is enough
        return None
    pairs = common_positions(wanted.tolist(), found.tolist())
    middle = at[pairs[len(pairs) // 2][1]]
    hit = np.zeros(len(wanted), bool)
    hit[[i for i, j in pairs if abs(at[j] - middle) <= size]] = True
    share = float(own[hit].sum() / own.sum())
    answered = float(own[answer:][hit[answer:]].sum() / max(own[answer:].sum(), 1e-12))
    return (share, answered) if share >= SURE or share >= LIKELY and answered >= SURE else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str], rank: int = RANK, block_items: int = 1000) -> DataFrame:
    """A row per document row and benchmark item that it holds: the columns ``keep``, ``item_id``, ``matched``,
    ``answer_matched`` and ``cosine``.

    ``matched`` is the part of the item, by weight of its telling words, that the document repeats in order. An item
    of frequent words alone is judged by its ``ENOUGH`` rarest. Case and punctuation do not matter. Null and empty texts and items match nothing; repeated rows and repeated
    items give a row each.
    """
    packed = docs.select(F.struct(*keep).alias("_row"), F.lower("text").alias("text"))
    found = [_leaks_of_block(packed, items, rank) for items in item_blocks(benchmark, block_items)]
    if not found:
        none = packed.where("false").select("_row", F.lit(0).cast("long").alias("item_id"))
        found = [none.select("*", *(F.lit(0.0).alias(c) for c in ("matched", "answer_matched", "cosine")))]
    return reduce(DataFrame.union, found).select("_row.*", "item_id", "matched", "answer_matched", "cosine")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), ["doc_id"])
