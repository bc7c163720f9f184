"""Why and when sold goods come back, and how many are still to come."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import ReportPeriod, as_double, utc_date
from orderlens.operators.revenue import paid_orders, value_merged_lines
from orderlens.schemas import KEY, MONEY


def returns_by_reason_and_week(slips: DataFrame, items: DataFrame, paid: DataFrame) -> DataFrame:
    """Slips, units and value of returned goods per reason and full weeks since the order.

    ``paid`` holds the orders that count; slips of products that an order never held are left out. A slip sent
    again counts once. Goods are worth the pair's highest price. A return dated before its order falls into
    a negative week, an undated one into none.
    """
    reason = F.lower(F.btrim("reason_code", F.lit(" \t\r\n")))
    counted = slips.where(F.col("returned_qty").isNotNull()).select(
        "slip_id", *KEY, "returned_qty", "return_date", F.when(reason != "", reason).otherwise("unknown").alias("reason")
    )
    sold = items.join(paid.select("order_id", "order_date"), "order_id").groupBy(*KEY, "order_date").agg(F.max("unit_price").alias("unit_price"))
    weeks = F.floor(F.date_diff("return_date", "order_date") / 7).cast("int")
    return (
        counted.distinct()
        .join(sold, KEY)
        .groupBy("reason", weeks.alias("weeks_after_order"))
        .agg(
            F.count("*").alias("slips"),
            F.sum("returned_qty").alias("units_returned"),
            as_double(F.sum(F.col("returned_qty") * F.coalesce("unit_price", F.lit(0).cast(MONEY)))).alias("returned_amount"),
        )
    )


def return_slip_reconciliation(slips: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Order-product pairs whose recorded returns and return slips don't add up to the same units.

    The difference is valued at the pair's highest price. Slips sent again count once, recorded returns
    each time. Sales, returns and slips are brought together in one shuffle.
    """
    once = slips.select("slip_id", *KEY, "returned_qty").distinct()
    rows = (
        items.select(*KEY, "unit_price")
        .unionByName(returns.select(*KEY, F.col("returned_qty").alias("recorded")), allowMissingColumns=True)
        .unionByName(once.select(*KEY, F.col("returned_qty").alias("on_slip")), allowMissingColumns=True)
    )
    zero = F.lit(0).cast("long")
    totals = rows.groupBy(*KEY).agg(
        F.coalesce(F.sum("recorded"), zero).alias("units_recorded"),
        F.coalesce(F.sum("on_slip"), zero).alias("units_on_slips"),
        F.coalesce(F.max("unit_price"), F.lit(0).cast(MONEY)).alias("price"),
    )
    difference = F.col("units_recorded") - F.col("units_on_slips")
    return totals.where(difference != 0).select(
        *KEY, "units_recorded", "units_on_slips", difference.alias("difference"), as_double(difference * F.col("price")).alias("amount")
    )


def return_reserve_by_month(orders: DataFrame, items: DataFrame, returns: DataFrame, year: int) -> DataFrame:
    """What was returned of each month's sales by the end of ``year``, and what is still expected back.

    The tables hold what had arrived by then; ``returns`` keeps ``loaded_at``. By the chain-ladder method, the
    returns of a young month grow as those of older months grew at the same age. Ages count the month
    boundaries between order and return. Every month has a row. Sales and returns share one shuffle.
    """
    paid = paid_orders(orders, ReportPeriod.year(year)).select("order_id", F.month("order_date").alias("month"))
    arrived = utc_date(F.col("loaded_at"))
    age = F.greatest((F.year(arrived) - year) * 12 + F.month(arrived) - F.col("month"), F.lit(0))
    by_age = [F.sum(F.when(age <= k, F.col("returned_qty"))).alias(f"units_{k}") for k in range(12)]
    price, none = F.coalesce("unit_price", F.lit(0).cast(MONEY)), F.lit(0).cast("decimal(38,2)")
    totals = (
        value_merged_lines(paid, items, returns, *by_age)
        .groupBy("month")
        .agg(F.sum("line_gross_amount").alias("gross"), *(F.sum(F.col(f"units_{k}") * price).alias(f"returned_{k}") for k in range(12)))
    )
    months = orders.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month")).join(totals, "month", "left")
    months = months.select("month", *(F.coalesce(c, none).alias(c) for c in totals.columns if c != "month"))

    all_months = Window.partitionBy(F.lit(0))  # twelve rows

    def growth(k: int) -> Column:
        """How much returns grow from age ``k`` to the next, over the months old enough to tell."""
        before, after = (F.sum(F.when(F.col("month") < 12 - k, F.col(f"returned_{at}"))).over(all_months).cast("double") for at in (k, k + 1))
        return F.when(before > 0, after / before).otherwise(1.0)

    months = months.select("*", *(growth(k).alias(f"growth_{k}") for k in range(11)))
    still_ahead = reduce(mul, (F.when(F.col("month") >= 12 - k, F.col(f"growth_{k}")).otherwise(1.0) for k in range(11)))
    to_date = as_double(F.get(F.array(*(f"returned_{k}" for k in range(12))), 12 - F.col("month")))
    report = months.select(
        F.format_string("%d-%02d", F.lit(year), "month").alias("year_month"),
        as_double(F.col("gross")).alias("gross_revenue"),
        to_date.alias("returned_to_date"),
        (to_date * (still_ahead - 1)).alias("expected_returns"),
    )
    return report.withColumn("expected_net", F.col("gross_revenue") - F.col("returned_to_date") - F.col("expected_returns"))
