"""Exact quantile cuts of whole columns without a global sort or window.

Approximate quantiles with a known rank error bracket each cut; only the few values inside a bracket are
ranked exactly. Equal values are counted together first, so a value shared by a third of all rows is
one row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def quantile_cuts(df: DataFrame, values: list[str], parts: int) -> dict[str, list]:
    """Per column the ``parts - 1`` values that split its rows into equal parts.

    The k-th cut is the ``ceil(k * n / parts)``-th smallest value, so a value lies above it exactly when
    at least ``k / parts`` of all rows are strictly smaller. Columns must be numeric and free of NULL;
    an empty table has no cuts. ``df`` is read three times and should be a stored table.
    """
    steps = range(1, parts)
    margin = 2 / SKETCH_ACCURACY
    probes = [min(max(k / parts + side, 0.0), 1.0) for k in steps for side in (-margin, margin)]
    sketches = [F.percentile_approx(F.col(v).cast("double"), probes, SKETCH_ACCURACY).alias(v) for v in values]
    found = df.agg(F.count("*").alias("_rows"), *sketches).first()
    if not found["_rows"]:
        return {v: [] for v in values}

    brackets = [(v, k, *found[v][2 * k - 2 : 2 * k]) for v in values for k in steps]
    below = df.agg(*[F.count_if(F.col(v).cast("double") < low).alias(f"b{i}") for i, (v, _, low, _) in enumerate(brackets)]).first()
    wanted = [-(-k * found["_rows"] // parts) - below[i] for i, (_, k, _, _) in enumerate(brackets)]

    inside = [
        F.when(
            F.col(v).cast("double").between(low, high),
            F.struct(F.lit(i).alias("cut"), F.lit(wanted[i]).alias("wanted"), F.col(v).cast("decimal(38,2)").alias("value")),
        )
        for i, (v, _, low, high) in enumerate(brackets)
    ]
    counted = df.select(F.explode(F.array_compact(F.array(*inside))).alias("c")).groupBy("c.cut", "c.wanted", "c.value").count()
    up_to = F.sum("count").over(Window.partitionBy("cut").orderBy("value"))
    cuts = counted.withColumn("up_to", up_to).where("up_to >= wanted").groupBy("cut").agg(F.min("value").alias("value"))
    exact = {r.cut: r.value for r in cuts.collect()}
    return {v: [exact[i] for i, b in enumerate(brackets) if b[0] == v] for v in values}
