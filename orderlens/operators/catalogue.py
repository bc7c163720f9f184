"""Reports that value order lines with the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import as_double, year_month
from orderlens.schemas import MONEY


def _zero_if_null(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast(MONEY))


def with_entry_in_force(days: DataFrame, entries: DataFrame) -> DataFrame:
    """``days`` with ``entry``: the product's catalogue record with the latest start not after ``order_date``.

    Of records that start on one day the last published counts. ``days`` should hold few rows per product,
    such as one per day: each product's days and records are put in order of time, and every day
    takes the last record before it.
    """
    fields = ["category", "list_price", "unit_cost"]
    latest = entries.groupBy("product_id", F.col("valid_from").alias("order_date")).agg(F.max_by(F.struct(*fields), "entry_id").alias("entry"))
    timeline = days.withColumn("is_day", F.lit(True)).unionByName(latest, allowMissingColumns=True)
    so_far = Window.partitionBy("product_id").orderBy("order_date", F.col("is_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return timeline.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where("is_day").drop("is_day")


def category_margin_by_month(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Revenue, value at list price, cost and margin per catalogue category and order month.

    All lines of a product on one day share a catalogue record, so they are added up first. A best
    seller then has one row per day, wherever its lines lie.
    """
    days = lines.groupBy("product_id", "order_date").agg(
        F.sum("line_gross_amount").alias("gross"),
        F.sum("line_returned_amount").alias("returned"),
        F.sum("qty").alias("qty"),
        F.sum(F.col("qty") - F.col("returned_qty")).alias("kept_qty"),
        F.count("*").alias("lines"),
    )
    valued = with_entry_in_force(days, entries).select("*", "entry.*")
    totals = valued.groupBy("category", year_month(F.col("order_date")).alias("year_month")).agg(
        F.sum("gross").alias("gross"),
        F.sum(F.col("gross") - F.col("returned")).alias("net"),
        F.sum(F.col("qty") * _zero_if_null("list_price")).alias("listed"),
        F.sum(F.col("kept_qty") * _zero_if_null("unit_cost")).alias("cost"),
        F.sum(F.when(F.col("unit_cost").isNull(), F.col("lines")).otherwise(0)).alias("lines_without_cost"),
    )
    return totals.select(
        "category",
        "year_month",
        as_double(F.col("gross")).alias("gross_revenue"),
        as_double(F.col("net")).alias("net_revenue"),
        as_double(F.col("listed")).alias("list_amount"),
        as_double(F.col("cost")).alias("cost_amount"),
        as_double(F.col("net") - F.col("cost")).alias("margin"),
        "lines_without_cost",
    )


def judged_lines(items: DataFrame, entries: DataFrame, factor: float = 10) -> DataFrame:
    """Each different order line once, with the number of its ``copies`` and its ``fair_price``.

    A price above ``factor`` times the product's highest list price is taken for a typing error, and the list
    price is fair instead. Prices of products without a positive list price stay.
    """
    prices = entries.groupBy("product_id").agg(F.max("list_price").alias("highest")).where("highest > 0")
    absurd = F.col("unit_price") > F.lit(str(factor)).cast("decimal(10,4)") * F.col("highest")
    once = items.groupBy("order_id", "product_id", "qty", "unit_price").agg(F.count("*").alias("copies"))
    return once.join(prices, "product_id", "left").select(
        *once.columns, F.when(absurd, F.col("highest")).otherwise(F.col("unit_price")).alias("fair_price")
    )


def line_corrections(judged: DataFrame) -> DataFrame:
    """What the correction changes, one row per line and ``reason``: surplus copies and absurd prices."""
    kind = "struct<reason:string,rows_dropped:bigint,new_price:decimal(18,2)>"
    copies = F.struct(F.lit("repeated line"), F.col("copies") - 1, F.lit(None)).cast(kind)
    price = F.struct(F.lit("absurd price"), F.lit(0), F.col("fair_price")).cast(kind)
    changes = F.array(F.when(F.col("copies") > 1, copies), F.when(F.col("fair_price") < F.col("unit_price"), price))
    return judged.select("order_id", "product_id", "qty", "unit_price", F.explode(F.array_compact(changes)).alias("change")).select("*", "change.*").drop("change")


def revenue_impact_of_line_errors(judged: DataFrame, paid: DataFrame) -> DataFrame:
    """Gross revenue per month as reported, without copies, and with absurd prices corrected too.

    All three versions of a line travel together: its quantity once and times its copies, its price as
    recorded and as corrected.
    """
    qty = F.coalesce("qty", F.lit(0).cast("long"))
    merged = (
        judged.join(paid, "order_id")
        .groupBy("order_id", "order_date", "product_id")
        .agg(
            F.sum(qty * F.col("copies")).alias("qty_reported"),
            F.sum(qty).alias("qty_once"),
            F.max("unit_price").alias("price"),
            F.max("fair_price").alias("fair_price"),
        )
    )
    totals = merged.groupBy(year_month(F.col("order_date")).alias("year_month")).agg(
        F.sum(F.col("qty_reported") * _zero_if_null("price")).alias("reported"),
        F.sum(F.col("qty_once") * _zero_if_null("price")).alias("once"),
        F.sum(F.col("qty_once") * _zero_if_null("fair_price")).alias("corrected"),
    )
    return totals.select(
        "year_month",
        as_double(F.col("reported")).alias("gross_reported"),
        as_double(F.col("once")).alias("gross_without_copies"),
        as_double(F.col("corrected")).alias("gross_corrected"),
    )
