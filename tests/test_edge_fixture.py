"""A small hand-built feed whose every report row is worked out by hand.

All rows are made up for the test. They cover every audit check and the rules that are easy to
get wrong: duplicate lines add up at the highest price, returns are not capped, a return of a
product the order never held is flagged but not valued, cohorts use the first paid month inside
the period, the two cohort definitions differ for an order without lines, and identical issue rows
are all kept.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import cohorts, quality, revenue
from orderlens.plans.inputs import ReportInputs
from orderlens.schemas import ORDER_HEADERS, ORDER_LINES, RETURN_LINES, SHOPPERS
from orderlens.sources.raw import RawTables
from tests.support import assert_rows_equal, spark_rows

LOADED = dt.datetime(2025, 2, 1)
D = dt.date.fromisoformat


def _price(text):
    return None if text is None else Decimal(text)


@pytest.fixture(scope="module")
def inputs(spark):
    customers = [(1, "2023-06-01"), (2, "2024-01-10"), (3, "2024-06-01"), (4, "2024-03-01"), (5, "2024-01-01"), (6, "2024-01-01")]
    orders = [
        (10, 1, "2023-12-31", "paid"),
        (11, 1, "2024-01-01", "paid"),
        (12, 1, "2024-03-15", "paid"),
        (13, 2, "2024-01-20", "paid"),
        (14, 2, "2024-02-10", "paid"),
        (15, 3, "2024-02-29", "paid"),
        (16, 3, "2024-12-31", "paid"),
        (17, 3, "2025-01-01", "paid"),
        (18, 5, "2024-04-01", "cancelled"),
        (19, 5, "2024-04-02", "pending"),
        (20, 6, "2024-01-05", "paid"),
    ]
    items = [
        (10, 1, 1, "99.00"), (11, 1, 2, "10.00"), (11, 1, 2, "10.00"), (11, 2, 1, "5.00"), (11, 2, 3, "8.00"),
        (12, 1, 1, "20.00"), (14, 1, None, "7.00"), (14, 2, 3, "10.00"), (15, 1, 0, "4.00"), (15, 2, -1, "6.00"),
        (15, 3, 2, "-1.50"), (15, 4, 5, "10.00"), (16, 1, 1, "12.50"), (17, 1, 1, "99.00"), (18, 1, 1, "99.00"),
        (20, 1, 2, None), (20, 1, 2, None), (20, 2, 1, "0.00"), (99, 1, 1, "1.00"), (99, 2, 1, "1.00"),
    ]
    returns = [(11, 1, 1), (11, 1, 1), (11, 2, 1), (12, 1, 3), (14, 9, 1), (15, 4, 0), (98, 1, 1)]
    raw = RawTables(
        shoppers=spark.createDataFrame([(c, D(d)) for c, d in customers], SHOPPERS),
        order_headers=spark.createDataFrame([(o, c, D(d), s, LOADED) for o, c, d, s in orders], ORDER_HEADERS),
        order_lines=spark.createDataFrame([(o, p, q, _price(u), LOADED) for o, p, q, u in items], ORDER_LINES),
        return_lines=spark.createDataFrame([(o, p, r, LOADED) for o, p, r in returns], RETURN_LINES),
    )
    return ReportInputs(raw)


def test_revenue_by_customer_in_order(inputs):
    got = spark_rows(revenue.revenue_by_customer(inputs.lines))
    assert got == [
        (3, 53.5, 0.0, 53.5, 0.0),
        (2, 30.0, 0.0, 30.0, 0.0),
        (1, 92.0, 88.0, 4.0, 0.9565),
        (6, 0.0, 0.0, 0.0, 0.0),
    ]


def test_revenue_monthly_by_customer_in_order(inputs):
    got = spark_rows(revenue.revenue_monthly_by_customer(inputs.lines))
    assert got == [
        (1, "2024-01", 72.0, 28.0, 44.0),
        (1, "2024-03", 20.0, 60.0, -40.0),
        (2, "2024-02", 30.0, 0.0, 30.0),
        (3, "2024-02", 41.0, 0.0, 41.0),
        (3, "2024-12", 12.5, 0.0, 12.5),
        (6, "2024-01", 0.0, 0.0, 0.0),
    ]


def test_cohort_monthly_revenue(inputs):
    got = spark_rows(cohorts.cohort_monthly_revenue(inputs.customer_months))
    assert got == [
        ("2024-01", "2024-01", 2, 2, 44.0, 44.0),
        ("2024-01", "2024-03", 2, 1, -40.0, 4.0),
        ("2024-02", "2024-02", 2, 2, 71.0, 71.0),
        ("2024-02", "2024-12", 2, 1, 12.5, 83.5),
    ]


def test_cohort_retention_proxy(inputs):
    got = spark_rows(cohorts.cohort_retention_proxy(cohorts.customer_active_months(inputs.paid)))
    assert got == [
        ("2024-01", "2024-01", 3, 3, 1.0),
        ("2024-01", "2024-02", 3, 1, 0.3333),
        ("2024-01", "2024-03", 3, 1, 0.3333),
        ("2024-02", "2024-02", 1, 1, 1.0),
        ("2024-02", "2024-12", 1, 1, 1.0),
    ]


def test_issue_log(inputs):
    base = inputs.base
    got = spark_rows(quality.dq_issues(base.customers, base.orders, base.items, base.returns))
    dup = "Duplicate (order_id, product_id) rows in order_items. cnt=2"
    expected = [
        ("DUPLICATE_ORDER_ITEM_KEY", "HIGH", "order_items", 11, None, 1, dup),
        ("DUPLICATE_ORDER_ITEM_KEY", "HIGH", "order_items", 11, None, 2, dup),
        ("DUPLICATE_ORDER_ITEM_KEY", "HIGH", "order_items", 20, None, 1, dup),
        ("EXACT_DUPLICATE_ORDER_ITEM_ROW", "MEDIUM", "order_items", 11, None, 1, "Exact duplicate rows. cnt=2"),
        ("EXACT_DUPLICATE_ORDER_ITEM_ROW", "MEDIUM", "order_items", 20, None, 1, "Exact duplicate rows. cnt=2"),
        ("INCONSISTENT_UNIT_PRICE", "HIGH", "order_items", 11, None, 2, "Different unit_price values for same key. distinct_prices=2"),
        ("NULL_QTY", "HIGH", "order_items", 14, None, 1, "qty is NULL"),
        ("NULL_UNIT_PRICE", "HIGH", "order_items", 20, None, 1, "unit_price is NULL"),
        ("NULL_UNIT_PRICE", "HIGH", "order_items", 20, None, 1, "unit_price is NULL"),
        ("NON_POSITIVE_QTY", "MEDIUM", "order_items", 15, None, 1, "qty <= 0. qty=0"),
        ("NON_POSITIVE_QTY", "MEDIUM", "order_items", 15, None, 2, "qty <= 0. qty=-1"),
        ("NON_POSITIVE_UNIT_PRICE", "MEDIUM", "order_items", 15, None, 3, "unit_price <= 0. unit_price=-1.5"),
        ("NON_POSITIVE_UNIT_PRICE", "MEDIUM", "order_items", 20, None, 2, "unit_price <= 0. unit_price=0.0"),
        ("ORPHAN_ORDER_ITEMS_ORDER", "HIGH", "order_items", 99, None, None, "order_items.order_id not found in orders"),
        ("ORPHAN_ORDER_ITEMS_ORDER", "HIGH", "order_items", 99, None, None, "order_items.order_id not found in orders"),
        ("ORPHAN_RETURNS_ORDER", "HIGH", "returns", 98, None, None, "returns.order_id not found in orders"),
        ("RETURN_EXCEEDS_SOLD_QTY", "HIGH", "returns", 12, None, 1, "returned_qty=3 > sold_qty=1"),
        ("RETURN_EXCEEDS_SOLD_QTY", "HIGH", "returns", 14, None, 9, "returned_qty=1 > sold_qty=0"),
        ("RETURN_EXCEEDS_SOLD_QTY", "HIGH", "returns", 98, None, 1, "returned_qty=1 > sold_qty=0"),
        ("PAID_ORDER_WITHOUT_ITEMS", "MEDIUM", "orders", 13, 2, None, "Paid order has no order_items rows"),
        ("CUSTOMER_WITHOUT_ORDERS", "LOW", "customers", None, 4, None, "Customer has no orders"),
    ]
    assert_rows_equal(got, expected, "issue log")


def test_issue_summary_order(inputs):
    base = inputs.base
    summary = spark_rows(quality.dq_issues_summary(quality.dq_issues(base.customers, base.orders, base.items, base.returns)))
    severities = [r[1] for r in summary]
    rank = {"HIGH": 0, "MEDIUM": 1}
    assert severities == sorted(severities, key=lambda s: rank.get(s, 2))
    assert sum(r[3] for r in summary) == 21
    assert summary[0] == ("DUPLICATE_ORDER_ITEM_KEY", "HIGH", "order_items", 3)
