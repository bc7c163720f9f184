"""Posting the lines of dropped CSV files to the recorded order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import as_double, year_month
from orderlens.operators.revenue import value_merged_lines
from orderlens.schemas import MONEY

SOURCE = ["source_file", "line_no"]


def posted_lines(good: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``earlier`` posted lines and those of ``good`` that weren't posted yet; each line of a file counts once."""
    once = good.dropDuplicates(SOURCE)
    return once if earlier is None else earlier.unionByName(once.join(earlier, SOURCE, "left_anti"))


def posting_effect(paid: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Each month's gross and net revenue without and with the posted lines, the ones in ``lines`` that name a source.

    A posted line adds to its pair's quantity, may raise its price, and with it the value of what came back. So
    both versions of a pair are valued side by side, in one pass over the lines.
    """
    recorded = F.col("source_file").isNull()
    pairs = value_merged_lines(
        paid,
        lines,
        returns,
        F.sum(F.when(recorded, F.col("qty"))).alias("qty_before"),
        F.max(F.when(recorded, F.col("unit_price"))).alias("price_before"),
        F.count("source_file").alias("posted"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    price = F.coalesce("price_before", F.lit(0).cast(MONEY))
    held = F.col("qty_before").isNotNull()  # returns of a pair that only a posted line holds had no sale before
    gross, returned = (F.coalesce(F.sum(F.when(held, F.col(units) * price)), zero) for units in ("qty_before", "returned_qty"))
    return pairs.groupBy(year_month(F.col("order_date")).alias("year_month")).agg(
        F.sum("posted").alias("lines_posted"),
        as_double(gross).alias("gross_before"),
        as_double(F.sum("line_gross_amount")).alias("gross_after"),
        as_double(gross - returned).alias("net_before"),
        as_double(F.sum("line_gross_amount") - F.sum("line_returned_amount")).alias("net_after"),
    )
