"""Hard negatives against scoring every vector."""

import math
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def by_scoring_all(rows, positives=5, negatives=5):
    known = sorted(
        (i, label, [math.floor(256 * x) for x in vector])
        for i, label, vector, _ in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    )
    found = []
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in known if i != anchor)
        for positive_score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [r for r in ranked if r[2] != label and 80 * -positive_score <= 100 * -r[0] <= 100 * -positive_score]
            found += [(anchor, positive, rank, i, -positive_score, -score) for rank, (score, i, _) in enumerate(near[:negatives], 1)]
    return sorted(found)


def vectors(kind):
    rng = random.Random(kind)
    rows = []
    for i in range(300):
        direction = rng.randrange(4)
        if kind == "few values":  # many equal scores
            vector = [float(rng.randrange(-1, 2)) for _ in range(5)]
        else:
            vector = [rng.gauss(direction == d % 4, 0.4) for d in range(12)]
        rows.append((i, rng.choice([0, 0, 0, 1, 2, None]) if kind == "few values" else (direction + (i % 7 == 0)) % 4, vector, "x"))
    if kind == "odd":
        rows[10], rows[20], rows[30] = (10, 1, [0.0] * 12, "x"), (20, 1, None, "x"), (30, 1, [math.nan] * 12, "x")
        rows[41], rows[42], rows[43] = (41, 1, [math.inf] + [1.0] * 11, "x"), (42, 1, [None] * 12, "x"), (43, 2, [0.5] * 3 + [0.0] * 9, "x")
    return rows


@pytest.mark.parametrize("kind", ["plain", "few values", "odd"])
@pytest.mark.parametrize("block_rows", [64, 8192])
def test_equals_scoring_every_vector(spark, kind, block_rows):
    rows = [(i, label, None if v is None else [None if x is None else round(x * 64) / 64 if math.isfinite(x) else x for x in v], s) for i, label, v, s in vectors(kind)]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(3)  # repeated rows count once
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows).collect()
    assert sorted(map(tuple, found)) == by_scoring_all(rows)
    assert found


def test_tables_without_anchors_or_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
    alone = spark.createDataFrame([(3, 1, [1.0], "x"), (None, 1, [1.0], "x"), (10, 1, [], "x")], SCHEMA)
    assert hard_negatives(alone, F.col("vec_id") % 10 == 0).collect() == []
