"""Data-quality audit: twelve checks feeding one issue log, plus a summary.

Every check returns rows of the issue-log schema (``orderlens.schemas.ISSUES``). The audit never
filters the data it reports on and never fixes it; one defect can raise several issues, and
identical issue rows are all kept.

Each check can run alone. The issue log does not repeat them: it brings orders, lines and returns together
with one shuffle by order id, and judges the rows where they then lie.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import float_text
from orderlens.schemas import ISSUE_COLUMNS, KEY

# Order items that one task of the issue log judges, so that its memory doesn't grow with the tables.
ITEMS_PER_TASK = 500_000


def _no_id() -> Column:
    return F.lit(None).cast("long")


def _text(*parts: str | Column) -> Column:
    return F.concat(*[F.lit(part) if isinstance(part, str) else part.cast("string") for part in parts])


def _kinds() -> dict[str, tuple[str, str, Column]]:
    """Severity, table and text of each type of issue; texts read the columns that the checks count."""
    sold = F.coalesce(F.col("sold_qty"), F.lit(0).cast("long"))
    return {
        "DUPLICATE_ORDER_ITEM_KEY": (
            "HIGH",
            "order_items",
            _text("Duplicate (order_id, product_id) rows in order_items. cnt=", F.col("item_rows")),
        ),
        "EXACT_DUPLICATE_ORDER_ITEM_ROW": ("MEDIUM", "order_items", _text("Exact duplicate rows. cnt=", F.col("n"))),
        "INCONSISTENT_UNIT_PRICE": (
            "HIGH",
            "order_items",
            _text("Different unit_price values for same key. distinct_prices=", F.col("distinct_prices")),
        ),
        "NULL_QTY": ("HIGH", "order_items", _text("qty is NULL")),
        "NULL_UNIT_PRICE": ("HIGH", "order_items", _text("unit_price is NULL")),
        "NON_POSITIVE_QTY": ("MEDIUM", "order_items", _text("qty <= 0. qty=", F.col("qty"))),
        "NON_POSITIVE_UNIT_PRICE": (
            "MEDIUM",
            "order_items",
            _text("unit_price <= 0. unit_price=", float_text(F.col("unit_price"))),
        ),
        "ORPHAN_ORDER_ITEMS_ORDER": ("HIGH", "order_items", _text("order_items.order_id not found in orders")),
        "ORPHAN_RETURNS_ORDER": ("HIGH", "returns", _text("returns.order_id not found in orders")),
        "RETURN_EXCEEDS_SOLD_QTY": (
            "HIGH",
            "returns",
            _text("returned_qty=", F.col("returned_qty"), " > sold_qty=", sold),
        ),
        "PAID_ORDER_WITHOUT_ITEMS": ("MEDIUM", "orders", _text("Paid order has no order_items rows")),
        "CUSTOMER_WITHOUT_ORDERS": ("LOW", "customers", _text("Customer has no orders")),
    }


def _issues(df: DataFrame, issue_type: str, *ids: str) -> DataFrame:
    """An issue for every row of ``df``, with those of its id columns that ``ids`` names."""
    severity, table_name, detail = _kinds()[issue_type]
    return df.select(
        F.lit(issue_type).alias("issue_type"),
        F.lit(severity).alias("severity"),
        F.lit(table_name).alias("table_name"),
        *[(F.col(name) if name in ids else _no_id()).alias(name) for name in ("order_id", "customer_id", "product_id")],
        detail.alias("issue_detail"),
    )


def item_key_stats(items: DataFrame) -> DataFrame:
    """Per (order, product): item rows, distinct non-null prices and sold quantity (NULL as 0)."""
    return items.groupBy(*KEY).agg(
        F.count("*").alias("item_rows"),
        F.count_distinct("unit_price").alias("distinct_prices"),
        F.sum(F.coalesce(F.col("qty"), F.lit(0).cast("long"))).alias("sold_qty"),
    )


def dq_duplicate_item_key(items: DataFrame) -> DataFrame:
    return _issues(item_key_stats(items).where("item_rows > 1"), "DUPLICATE_ORDER_ITEM_KEY", *KEY)


def dq_exact_duplicate_item(items: DataFrame) -> DataFrame:
    """Groups of rows equal in order, product, quantity and price (NULL equal to NULL)."""
    groups = items.groupBy(*KEY, "qty", "unit_price").agg(F.count("*").alias("n"))
    return _issues(groups.where("n > 1"), "EXACT_DUPLICATE_ORDER_ITEM_ROW", *KEY)


def dq_inconsistent_unit_price(items: DataFrame) -> DataFrame:
    return _issues(item_key_stats(items).where("distinct_prices > 1"), "INCONSISTENT_UNIT_PRICE", *KEY)


def _row_checks() -> dict[str, Column]:
    """The issues that a single order item can have by itself."""
    return {
        "NULL_QTY": F.col("qty").isNull(),
        "NULL_UNIT_PRICE": F.col("unit_price").isNull(),
        "NON_POSITIVE_QTY": F.col("qty") <= 0,
        "NON_POSITIVE_UNIT_PRICE": F.col("unit_price") <= 0,
    }


def _row_check(items: DataFrame, issue_type: str) -> DataFrame:
    return _issues(items.where(_row_checks()[issue_type]), issue_type, *KEY)


def dq_null_qty(items: DataFrame) -> DataFrame:
    return _row_check(items, "NULL_QTY")


def dq_null_unit_price(items: DataFrame) -> DataFrame:
    return _row_check(items, "NULL_UNIT_PRICE")


def dq_non_positive_qty(items: DataFrame) -> DataFrame:
    return _row_check(items, "NON_POSITIVE_QTY")


def dq_non_positive_unit_price(items: DataFrame) -> DataFrame:
    return _row_check(items, "NON_POSITIVE_UNIT_PRICE")


def _findings(checks: dict[str, Column], **more: dict[str, Column]) -> Column:
    """One element for each check that holds on a row; ``more`` adds fields, given by type of issue."""
    kinds = _kinds()
    found = []
    for issue_type, condition in checks.items():
        severity, table_name, detail = kinds[issue_type]
        fields = {"issue_type": F.lit(issue_type), "severity": F.lit(severity), "table_name": F.lit(table_name), "issue_detail": detail}
        fields |= {name: values[issue_type] for name, values in more.items()}
        found.append(F.when(condition, F.struct(*[value.alias(name) for name, value in fields.items()])))
    return F.explode(F.array_compact(F.array(*found)))


def row_level_item_issues(items: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """All four row-level item checks in one scan: each row emits an array of its findings.

    Columns named in ``carry`` (such as the arrival time) are kept after the issue columns.
    """
    found = items.select(*KEY, *carry, _findings(_row_checks()).alias("f"))
    return found.select("f.*", *KEY, _no_id().alias("customer_id"), *carry).select(*ISSUE_COLUMNS, *carry)


def dq_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    orphans = items.select("order_id").join(orders.select("order_id"), "order_id", "left_anti")
    return _issues(orphans, "ORPHAN_ORDER_ITEMS_ORDER", "order_id")


def dq_orphan_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    orphans = returns.select("order_id").join(orders.select("order_id"), "order_id", "left_anti")
    return _issues(orphans, "ORPHAN_RETURNS_ORDER", "order_id")


def dq_return_exceeds_sold(returns: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs whose total returned quantity exceeds the total sold; never sold counts as 0."""
    returned = returns.groupBy(*KEY).agg(F.sum("returned_qty").alias("returned_qty"))
    return return_exceeds_sold_issues(returned.join(item_key_stats(items).select(*KEY, "sold_qty"), KEY, "left"))


def _over_returned() -> Column:
    return F.col("returned_qty") > F.coalesce(F.col("sold_qty"), F.lit(0))


def return_exceeds_sold_issues(totals: DataFrame) -> DataFrame:
    """Issue rows from per-pair totals ``(order_id, product_id, returned_qty, sold_qty)``.

    A NULL ``sold_qty`` (never sold) counts as 0; a NULL ``returned_qty`` (no counted return) never
    raises a finding.
    """
    return _issues(totals.where(_over_returned()), "RETURN_EXCEEDS_SOLD_QTY", *KEY)


def dq_paid_order_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    ordered = items.select("order_id").distinct()
    lonely = orders.where(F.col("status") == "paid").join(ordered, "order_id", "left_anti")
    return _issues(lonely, "PAID_ORDER_WITHOUT_ITEMS", "order_id", "customer_id")


def dq_customer_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select("customer_id").distinct()
    idle = customers.join(buyers, "customer_id", "left_anti")
    return _issues(idle, "CUSTOMER_WITHOUT_ORDERS", "customer_id")


def issues_by_order(orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """The issues of all eleven checks on orders, order items and returns, from one shuffle by order id.

    Orders are the rows without ``is_item``. Equal rows are counted together after the
    shuffle. Windows over an order's product add up its rows; the product's first row reports what concerns
    the product as a whole.
    """
    rows = reduce(
        lambda some, more: some.unionByName(more, allowMissingColumns=True),
        [
            items.select(*KEY, "qty", "unit_price", F.lit(None).cast("long").alias("back"), F.lit(True).alias("is_item")),
            returns.select(*KEY, F.col("returned_qty").alias("back"), F.lit(False).alias("is_item")),
            orders.select("order_id", "customer_id", (F.col("status") == "paid").alias("is_paid")),
        ],
    )
    tasks = max(items.sparkSession.sparkContext.defaultParallelism, math.ceil(items.count() / ITEMS_PER_TASK))
    by_order = rows.repartition(tasks, "order_id")
    values = by_order.groupBy(*KEY, "is_item", "qty", "unit_price", "customer_id", "is_paid").agg(
        F.count("*").alias("n"), F.sum("back").alias("back")
    )
    order, product = Window.partitionBy("order_id"), Window.partitionBy(*KEY)
    in_order = product.orderBy(F.asc_nulls_last("is_item"), "unit_price", "qty")
    price = F.col("unit_price")
    totals = values.select(
        "*",
        (F.row_number().over(in_order) == 1).alias("is_first"),
        (price.isNotNull() & ~price.eqNullSafe(F.lag(price).over(in_order))).cast("long").alias("new_price"),
    ).select(
        "*",
        F.sum(F.when(F.col("is_item"), F.col("n"))).over(product).alias("item_rows"),
        F.sum(F.coalesce(F.col("qty"), F.lit(0)) * F.col("n")).over(product).alias("sold_qty"),
        F.sum("back").over(product).alias("returned_qty"),
        F.sum("new_price").over(product).alias("distinct_prices"),
        F.bool_or(F.col("is_item").isNull()).over(order).alias("placed"),
        F.coalesce(F.bool_or("is_item").over(order), F.lit(False)).alias("has_items"),
    )
    no_order = F.col("order_id").isNull()  # rows without an order id don't belong together
    orphan = no_order | ~F.col("placed")
    each_row = {name: F.col("is_item") & check for name, check in _row_checks().items()}
    each_order_row = {"ORPHAN_ORDER_ITEMS_ORDER": F.col("is_item") & orphan, "ORPHAN_RETURNS_ORDER": ~F.col("is_item") & orphan}
    each_order_row["PAID_ORDER_WITHOUT_ITEMS"] = F.col("is_item").isNull() & F.col("is_paid") & (no_order | ~F.col("has_items"))
    once = {
        "EXACT_DUPLICATE_ORDER_ITEM_ROW": F.col("is_item") & (F.col("n") > 1),
        "DUPLICATE_ORDER_ITEM_KEY": F.col("is_first") & (F.col("item_rows") > 1),
        "INCONSISTENT_UNIT_PRICE": F.col("is_first") & (F.col("distinct_prices") > 1),
        "RETURN_EXCEEDS_SOLD_QTY": F.col("is_first") & _over_returned(),
    }
    copies = dict.fromkeys(each_row | each_order_row, F.col("n")) | dict.fromkeys(once, F.lit(1).cast("long"))
    product_id = dict.fromkeys(each_row | once, F.col("product_id")) | dict.fromkeys(each_order_row, _no_id())
    checks = each_row | each_order_row | once
    # Few rows have an issue, so texts are only put together for those.
    bad = totals.where(reduce(Column.__or__, [F.coalesce(check, F.lit(False)) for check in checks.values()]))
    found = bad.select("order_id", "customer_id", _findings(checks, copies=copies, product_id=product_id).alias("f"))
    return found.select(
        "order_id", "customer_id", "f.*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("f.copies")))
    ).select(*ISSUE_COLUMNS)


def dq_issues(customers: DataFrame, orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """The whole issue log: the bag union of all twelve checks."""
    parts = [
        issues_by_order(orders, items, returns),
        dq_customer_without_orders(customers, orders),
    ]
    return reduce(DataFrame.unionByName, parts).select(*ISSUE_COLUMNS)


def dq_issues_summary(issues: DataFrame) -> DataFrame:
    """Issues per type, severity and table: HIGH first, then MEDIUM, then others; by count."""
    rank = F.when(F.col("severity") == "HIGH", 1).when(F.col("severity") == "MEDIUM", 2).otherwise(3)
    return (
        issues.groupBy("issue_type", "severity", "table_name")
        .agg(F.count("*").alias("cnt"))
        .orderBy(rank, F.col("cnt").desc(), "issue_type")
    )


def issue_counts_by_check_and_month(issues: DataFrame, orders: DataFrame) -> DataFrame:
    """Issues per type and month of the affected stored order (NULL month as its own group).

    Issues without an order id skip the join, so NULL keys never pile up in one join partition.
    """
    with_order = (
        issues.where(F.col("order_id").isNotNull())
        .groupBy("issue_type", "order_id")
        .agg(F.count("*").alias("n"))
        .join(orders.select("order_id", F.date_format("order_date", "yyyy-MM").alias("order_month")), "order_id", "left")
        .select("issue_type", "order_month", "n")
    )
    without_order = (
        issues.where(F.col("order_id").isNull())
        .groupBy("issue_type")
        .agg(F.count("*").alias("n"))
        .select("issue_type", F.lit(None).cast("string").alias("order_month"), "n")
    )
    return (
        with_order.unionByName(without_order)
        .groupBy("issue_type", "order_month")
        .agg(F.sum("n").alias("cnt"))
        .orderBy("issue_type", "order_month")
    )


def issue_counts_by_customer(issues: DataFrame, orders: DataFrame) -> DataFrame:
    """Issue rows touching each customer: through the stored order, or directly when no order."""
    per_order = (
        issues.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("n"), F.count_if(F.col("severity") == "HIGH").alias("high"))
        .join(orders.select("order_id", "customer_id"), "order_id")
        .select("customer_id", "n", "high")
    )
    direct = (
        issues.where(F.col("order_id").isNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("n"), F.count_if(F.col("severity") == "HIGH").alias("high"))
    )
    return (
        per_order.unionByName(direct)
        .groupBy("customer_id")
        .agg(F.sum("n").alias("issue_count"), F.sum("high").alias("high_issue_count"))
    )


def issue_log_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Issue values whose number of occurrences differs between two logs (NULL equal to NULL)."""
    tagged = before.withColumn("_side", F.lit(0)).unionByName(after.withColumn("_side", F.lit(1)))
    return (
        tagged.groupBy(*ISSUE_COLUMNS)
        .agg(
            F.count_if(F.col("_side") == 0).alias("count_before"),
            F.count_if(F.col("_side") == 1).alias("count_after"),
        )
        .where(F.col("count_before") != F.col("count_after"))
    )
