"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in few of them. Pairs are
found with the general pigeonhole principle: cut the 64 bits into ``m`` partitions and give each a
threshold ``t_i`` >= -1 with ``sum(t_i) = distance - m + 1``; two fingerprints within ``distance``
then agree up to ``t_i`` bits in at least one partition ``i``. Bits that vary together share a
partition. Each fingerprint gets its own thresholds, by dynamic programming over the number of
candidates it would meet, so it avoids the partitions in which it is common.

Equal fingerprints are merged first, so a large group of copies costs one row.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, row_key, stored, with_columns
from orderlens.llm.graph import components, spanning_links

BITS = 64
COARSE = 16  # leading bits of a partition whose values are counted, so a count table has a fixed size


def fingerprint(text: bytes, shingle_words: int, seed: int = 42, block: int = 1 << 16) -> int:
    """A bit is 1 if it is set in over half the shingles' hashes; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][min(shingle_words, len(words)) - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for first in range(0, len(ends), block):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[first : first + block], ends[first : first + block])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``key`` and ``fp`` (the 64 bits as a signed LONG) for every row; a null text has no words."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(values)], names=["_row", "fp"])

    rows = docs.select(F.struct("doc_id", row_key().alias("key")).alias("_row"), "text")
    return rows.mapInArrow(run, with_columns(rows, "fp long")).select("_row.*", "fp")


def correlated_partitions(together: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Splits the bits into ``parts`` groups of near-equal size, correlated bits in one group.

    ``together[i, j]`` counts the fingerprints that have bits i and j set.
    """
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        group = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < (BITS - part + parts - 1) // parts and free:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        groups.append(group)
    return groups


def partition_values(fps: np.ndarray, groups: list[list[int]]) -> list[np.ndarray]:
    """Each partition's bits of every fingerprint, gathered into one number."""
    fps = fps.view(np.uint64)
    return [
        sum(((fps >> np.uint64(bit)) & np.uint64(1)) << np.uint64(at) for at, bit in enumerate(group)) for group in groups
    ]


def near_counts(counts: np.ndarray, distance: int) -> np.ndarray:
    """``out[d, v]``: how many counted values differ from ``v`` in exactly ``d`` of the coarse bits."""
    out = np.zeros((distance + 1, len(counts)))
    out[0], at = counts, np.arange(len(counts))
    for bit in range(COARSE):
        out[1:] += out[:-1][:, at ^ (1 << bit)]
    return out


def probe_costs(near: np.ndarray, width: int) -> np.ndarray:
    """``out[t + 1, v]``: cost of probing a partition within ``t`` bits; -1 probes nothing.

    One probe sent costs as much as ``PROBE`` fingerprints met. Bits beyond the coarse ones are
    taken as evenly spread.
    """
    rest, distance = width - COARSE, len(near) - 1
    out = np.zeros((distance + 2, near.shape[1]))
    for t in range(distance + 1):
        met = sum(near[d] * comb(rest, e) for d in range(t + 1) for e in range(t - d + 1)) / 2.0**rest
        out[t + 1] = PROBE * sum(comb(width, e) for e in range(t + 1)) + met
    return out


PROBE = 4.0


def allocate_thresholds(costs: list[np.ndarray], distance: int) -> np.ndarray:
    """Cheapest thresholds per fingerprint, ``costs[i][t + 1, row]``; they add up to distance - m + 1."""
    total, rows = distance + 1, costs[0].shape[1]
    best, choice = np.full((total + 1, rows), np.inf), []
    best[0] = 0
    for cost in costs:
        options = np.full((total + 1, total + 1, rows), np.inf)  # by spent so far and by what this one gets
        for spent in range(total + 1):
            for own in range(spent + 1):
                options[spent, own] = best[spent - own] + cost[own]
        choice.append(options.argmin(axis=1))
        best = options.min(axis=1)
    left, out = np.full(rows, total), np.empty((len(costs), rows), np.int64)
    for part in range(len(costs) - 1, -1, -1):
        out[part] = choice[part][left, np.arange(rows)]
        left = left - out[part]
    return out - 1


def masks_within(width: int, distance: int) -> np.ndarray:
    flips = (sum(1 << b for b in bits) for d in range(distance + 1) for bits in combinations(range(width), d))
    return np.fromiter(flips, np.uint64)


def partition_count(rows: int, distance: int) -> int:
    """The number of partitions with the least expected cost, were all bits even."""

    def cost(parts: int) -> float:
        width, spare = BITS // parts, distance + 1 - parts
        each = [spare // parts + (i < spare % parts) for i in range(parts)]
        probes = sum(comb(width, e) for t in each for e in range(t + 1))
        return probes * (PROBE + rows / 2.0**width)

    return min(range(2, max(3, min(distance + 1, BITS // COARSE) + 1)), key=cost)


def similar_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values in column ``fp`` that differ in 1 to ``distance`` bits.

    The statistics sent to the tasks have a fixed size: 64 x 64 bit counts, and one count per
    partition for each value of its 16 leading bits.
    """
    rows = distinct.count()
    parts = partition_count(rows, distance)

    def bit_pairs(batches):
        seen = np.zeros((BITS, BITS))
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            seen += bits.T @ bits
        yield pa.record_batch([pa.array(np.arange(BITS * BITS)), pa.array(seen.ravel())], names=["cell", "n"])

    together = np.zeros(BITS * BITS)
    for cell, n in distinct.select("fp").mapInArrow(bit_pairs, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
        together[cell] = n
    groups = correlated_partitions(together.reshape(BITS, BITS), rows, parts)

    def coarse_values(batches):
        for batch in batches:
            values = partition_values(batch.column(0).to_numpy(zero_copy_only=False), groups)
            keys = np.concatenate([(v & np.uint64((1 << COARSE) - 1)).astype(np.int64) * parts + i for i, v in enumerate(values)])
            found, n = np.unique(keys, return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(n.astype(np.int64))], names=["cell", "n"])

    counts = np.zeros((1 << COARSE) * parts)
    found = distinct.select("fp").mapInArrow(coarse_values, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    costs = [
        probe_costs(near_counts(np.ascontiguousarray(counts[i::parts]), distance), len(group)).astype(np.float32)
        for i, group in enumerate(groups)
    ]
    shared = distinct.sparkSession.sparkContext.broadcast(costs)

    def held(batches):
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            for part, values in enumerate(partition_values(fps, groups)):
                yield pa.record_batch([pa.array(np.full(len(fps), part, np.int32)), pa.array(values.view(np.int64)), pa.array(fps)], names=["part", "value", "fp"])

    def probes(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                fps = batch.column(0).slice(first, 2000).to_numpy(zero_copy_only=False)
                values = partition_values(fps, groups)
                own = [c[:, (v & np.uint64((1 << COARSE) - 1)).astype(np.int64)] for c, v in zip(shared.value, values)]
                limits = allocate_thresholds(own, distance)
                for part, group in enumerate(groups):
                    for limit in np.unique(limits[part]):
                        if limit < 0:
                            continue
                        at, flips = np.flatnonzero(limits[part] == limit), masks_within(len(group), int(limit))
                        keys = (values[part][at][:, None] ^ flips).ravel().view(np.int64)
                        yield pa.record_batch(
                            [pa.array(np.full(len(keys), part, np.int32)), pa.array(keys), pa.array(np.repeat(fps[at], len(flips)))],
                            names=["part", "value", "probe"],
                        )

    met = distinct.select("fp").mapInArrow(held, "part int, value long, fp long")
    asked = distinct.select("fp").mapInArrow(probes, "part int, value long, probe long")
    near = (
        (asked["part"] == met["part"])
        & (asked["value"] == met["value"])
        & (asked["probe"] < met["fp"])  # each finds all others, so one of the two is enough
        & (F.bit_count(asked["probe"].bitwiseXOR(met["fp"])) <= distance)
    )
    return asked.join(met, near).select(F.col("probe").alias("a"), F.col("fp").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``key``, ``fp``, ``component_id`` and ``component_key`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``distance`` bits; ``component_id`` is
    the smallest id reachable over links, the document's own included, and ``component_key`` that
    document's ``corpus.row_key``. Null and blank texts share the fingerprint 0 and link like any others.
    A null id names a group only if all ids in it are null. Repeated rows give repeated results; an empty
    table gives none.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    distinct = stored(marked.groupBy("fp").agg(first), "distinct-fingerprints")
    roots = components(spanning_links(similar_fingerprints(distinct, distance)))
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = placed.groupBy("root").agg(F.min("first").alias("of"))
    per_fp = stored(placed.join(named, "root").select("fp", F.col("of.doc_id").alias("component_id"), F.col("of.key").alias("component_key")), "fingerprint-groups")
    return marked.join(per_fp, "fp").select("doc_id", "key", "fp", "component_id", "component_key")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, at most 4 differing bits."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
