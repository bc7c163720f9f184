"""Win-back counts and signup-month cohorts on a small hand-built feed, worked out by hand.

All rows are made up for the test. They cover the edges of both reports: a gap of exactly three
idle months counts as a return and a gap of two does not; a paid order without lines still makes
a month active; cancelled orders and orders outside the period are not activity; revenue is net of
returns; customers without a stored record (no signup date, or no customer row at all) form one
NULL cohort instead of being dropped; a signup cohort counts members who never bought.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import cohorts
from orderlens.plans.inputs import ReportInputs
from orderlens.schemas import ORDER_HEADERS, ORDER_LINES, RETURN_LINES, SHOPPERS
from orderlens.sources.raw import RawTables
from tests.support import spark_rows

LOADED = dt.datetime(2025, 2, 1)
D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def inputs(spark):
    customers = [
        (1, D("2023-11-05")),
        (2, D("2024-02-01")),
        (3, D("2024-02-20")),
        (4, None),
        (5, D("2024-02-25")),
    ]
    orders = [
        (100, 1, "2023-12-10", "paid"),
        (101, 1, "2024-01-15", "paid"),
        (102, 1, "2024-05-03", "paid"),
        (103, 1, "2025-01-02", "paid"),
        (200, 2, "2024-02-11", "paid"),
        (201, 2, "2024-05-30", "paid"),
        (202, 2, "2024-09-09", "paid"),
        (203, 2, "2024-08-01", "cancelled"),
        (300, 3, "2024-01-05", "cancelled"),
        (301, 3, "2024-06-06", "paid"),
        (400, 4, "2024-03-03", "paid"),
        (600, 6, "2024-03-30", "paid"),
    ]
    # Order 202 has no lines: it makes September active but earns nothing.
    items = [
        (100, 1, 1, "70.00"),
        (101, 1, 1, "100.00"),
        (102, 2, 2, "25.00"),
        (103, 1, 1, "80.00"),
        (200, 1, 1, "20.00"),
        (201, 3, 1, "10.00"),
        (203, 1, 1, "60.00"),
        (300, 1, 1, "90.00"),
        (301, 4, 3, "10.00"),
        (400, 1, 4, "10.00"),
        (600, 5, 1, "5.00"),
    ]
    returns = [(102, 2, 1)]
    raw = RawTables(
        shoppers=spark.createDataFrame(customers, SHOPPERS),
        order_headers=spark.createDataFrame([(o, c, D(d), s, LOADED) for o, c, d, s in orders], ORDER_HEADERS),
        order_lines=spark.createDataFrame([(o, p, q, Decimal(u), LOADED) for o, p, q, u in items], ORDER_LINES),
        return_lines=spark.createDataFrame([(o, p, r, LOADED) for o, p, r in returns], RETURN_LINES),
    )
    return ReportInputs(raw)


def test_reactivation_counts_returns_after_three_idle_months(inputs):
    got = spark_rows(cohorts.customer_reactivation(cohorts.customer_active_months(inputs.paid)))
    assert got == [
        ("2024-01", 1, 0, 0.0),
        ("2024-02", 1, 0, 0.0),
        ("2024-03", 2, 0, 0.0),
        ("2024-05", 2, 1, 0.5),
        ("2024-06", 1, 0, 0.0),
        ("2024-09", 1, 1, 1.0),
    ]


def test_reactivation_threshold_is_a_parameter(inputs):
    got = spark_rows(cohorts.customer_reactivation(cohorts.customer_active_months(inputs.paid), min_idle_months=2))
    assert [(r[0], r[2]) for r in got] == [
        ("2024-01", 0),
        ("2024-02", 0),
        ("2024-03", 0),
        ("2024-05", 2),
        ("2024-06", 0),
        ("2024-09", 1),
    ]


def test_signup_cohorts_keep_unknown_customers_and_count_non_buyers(inputs):
    got = spark_rows(cohorts.cohort_revenue_by_signup_month(inputs.customer_months, inputs.base.customers))
    assert got == [
        ("2023-11", "2024-01", 1, 1, 100.0, 100.0),
        ("2023-11", "2024-05", 1, 1, 25.0, 125.0),
        ("2024-02", "2024-02", 3, 1, 20.0, 20.0),
        ("2024-02", "2024-05", 3, 1, 10.0, 30.0),
        ("2024-02", "2024-06", 3, 1, 30.0, 60.0),
        (None, "2024-03", None, 2, 45.0, 45.0),
    ]


def test_signup_cohorts_add_up_to_the_customer_month_report(inputs):
    report = cohorts.cohort_revenue_by_signup_month(inputs.customer_months, inputs.base.customers)
    total = sum(r.cohort_net_revenue for r in report.collect())
    assert total == pytest.approx(float(sum(r.net for r in inputs.customer_months.collect())))
