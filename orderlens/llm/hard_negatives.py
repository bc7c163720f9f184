"""Hard negatives for contrastive training: for an anchor and a text that belongs to it, others that score nearly
as high but belong elsewhere.

The search is Fagin's threshold algorithm. The vectors are dealt into blocks of bounded size. A block
keeps one list per dimension, sorted by component. An anchor reads all lists together, each from the end
that its own component's sign favours, and scores every vector it meets in full. No vector still unmet
can score more than the sum over the last components read, the threshold. Once that lies strictly below the last
score wanted of every window, the block has nothing more to give. The best of all blocks are then ranked.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.corpus import stored

# Larger components could give scores beyond 64 bits.
LARGEST = float(2**22)
WINDOW = "struct<positive_id:bigint,positive_score:bigint,least:bigint,most:bigint>"
ANY_SCORE = f"array(cast(struct(null, null, {-(2**62)}, {2**62}) as {WINDOW}))"
FIRST_STEP = 32


class SortedLists:
    """One block of vectors, by ascending id, with the order of their components in every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.largest = int(np.abs(vectors).max(initial=0))
        self.vectors = vectors
        self.floats = vectors.astype(np.float64)
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.components = np.take_along_axis(vectors.T, self.order, axis=1)

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if self.largest * int(np.abs(anchor).sum()) < 2**53:  # then floating-point sums are exact
            return (self.floats[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[dict], count: int):
        """Per window, the places and scores of its first ``count`` wanted vectors: highest score, then smallest id."""
        n = len(self.ids)
        rising, falling = np.flatnonzero(anchor < 0), np.flatnonzero(anchor >= 0)
        scores, met = np.zeros(n, np.int64), np.zeros(n, bool)
        depth, step = 0, FIRST_STEP
        while depth < n and not met.all():
            deeper = min(n, depth + step)
            new = np.zeros(n, bool)
            new[self.order[rising, depth:deeper]] = True
            new[self.order[falling, n - deeper : n - depth]] = True
            new &= ~met
            rows = np.flatnonzero(new)
            scores[rows] = self._scores(rows, anchor)
            met |= new
            depth, step = deeper, step * 2
            threshold = int(self.components[rising, depth - 1] @ anchor[rising] + self.components[falling, n - depth] @ anchor[falling])
            above = scores[met & wanted & (scores > threshold)]
            if all(threshold < w["least"] or np.count_nonzero((above >= w["least"]) & (above <= w["most"])) >= count for w in windows):
                break
        able = np.flatnonzero(met & wanted)
        for window in windows:
            rows = able[(scores[able] >= window["least"]) & (scores[able] <= window["most"])]
            rows = rows[np.argsort(-scores[rows], kind="stable")[:count]]
            yield window, rows, scores[rows]


def _matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros, or cut, to ``width`` (by default the longest)."""
    sizes = np.diff(lists.offsets.to_numpy())
    width = max(1, int(sizes.max(initial=0))) if width is None else width
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), np.int64)
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def _search(vectors: DataFrame, questions: DataFrame, blocks: int, same_label: bool, count: int) -> DataFrame:
    """The first ``count`` vectors in every window of every question, over all blocks, with their ``rank``.

    A block's vectors come before its questions in one stream, so a task holds one block, never the questions.
    """
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    columns = ["vec_id", "label_key", "components"]
    told = vectors.select(block.alias("block"), *columns, F.lit(None).cast(f"array<{WINDOW}>").alias("windows"))
    asked = questions.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), *columns, "windows")
    dealt = told.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", F.col("windows").isNotNull(), "vec_id")

    def parts(batches):
        """Slices of the stream that lie in one block and hold only vectors or only questions."""
        for batch in batches:
            kind = batch.column(0).to_numpy() * 2 + np.asarray(batch.column(4).is_valid())
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    yield int(kind[a]), batch.slice(a, b - a)

    def run(batches):
        lists, held = None, -1
        for kind, slices in groupby(parts(batches), lambda part: part[0]):
            if kind % 2 == 0:
                table = pa.Table.from_batches([s for _, s in slices]).combine_chunks()
                ids, labels, components = (table.column(i).chunk(0) for i in (1, 2, 3))
                lists, held = SortedLists(ids.to_numpy(), labels.to_numpy(), _matrix(components)), kind
                continue
            for _, batch in slices:
                if held != kind - 1:  # a block without vectors
                    continue
                found = []
                anchors = _matrix(batch.column(3), lists.vectors.shape[1])
                for anchor_id, label, anchor, windows in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), anchors, batch.column(4).to_pylist()):
                    wanted = ((lists.labels == label) == same_label) & (lists.ids != anchor_id)
                    for window, rows, scores in lists.best(anchor, wanted, windows, count):
                        found += [(anchor_id, window["positive_id"], window["positive_score"], i, s) for i, s in zip(lists.ids[rows].tolist(), scores.tolist())]
                names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 5, names=names)

    best = dealt.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, block_rows: int = 8192
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; more columns are ignored. Components count as
    floor(``scale`` * x), and two vectors score their inner product. Higher scores come first, equal ones by
    smaller id. An anchor's positives are the first ``positives`` others of its label. A positive's
    negatives are the first ``negatives`` vectors of other labels that score between ``least_percent`` % of
    the positive's score and that score; a positive with a negative score has none.

    Rows with a null id, label, vector or component take no part, nor those with a component that is not finite
    or reaches 2**22. Of rows that share an id, the one with the smallest label and components counts. A
    shorter vector is filled up with zeros. Without anchors or vectors the result is empty.

    Work grows with anchors times vectors, as every anchor asks every block of ``block_rows`` vectors.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select("vec_id", F.struct("label", components.alias("components")).alias("row"))
    keyed = rows.groupBy("vec_id").agg(F.min("row").alias("row"))
    known = stored(keyed.select("vec_id", F.xxhash64("row.label").alias("label_key"), "row.components"), "vectors")
    blocks = max(1, -(-known.count() // block_rows))

    anchors = known.where(is_anchor)
    closest = _search(known, anchors.withColumn("windows", F.expr(ANY_SCORE)), blocks, same_label=True, count=positives)
    least = F.expr(f"({least_percent} * score + 99) div 100")
    window = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), least.alias("least"), F.col("score").alias("most"))
    windows = closest.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window.cast(WINDOW)).alias("windows"))
    found = _search(known, anchors.join(windows, "vec_id"), blocks, same_label=False, count=negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
