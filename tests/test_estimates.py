"""Approximate reports: every estimate lies within its stated bound of the exact DuckDB value."""

import math
from collections import defaultdict

import pytest

from orderlens.plans import report_sql, revenue_reports
from tests.support import data_dir, duck_rows

SCALES = ("sf0.001", "sf0.01", "odd")


def _exact(base, sql):
    columns, rows = duck_rows(base, sql)
    return [dict(zip(columns, r)) for r in rows]


def _rank_ok(values_sorted, estimate, q, n):
    """``estimate`` is a value whose 1-based rank is within max(1, 1% of n) of ceil(q * n)."""
    target = math.ceil(q * n)
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values_sorted) if abs(float(v) - estimate) < 1e-6]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_active_buyers_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = defaultdict(set)
    for r in _exact(base, report_sql.CUSTOMER_ACTIVE_MONTHS):
        exact[r["year_month"]].add(r["customer_id"])
    got = {r.year_month: r.buyers_estimate for r in revenue_reports.approx_active_buyers_by_month(spark, base).collect()}
    assert set(got) == set(exact) and got
    for month, customers in exact.items():
        assert abs(got[month] - len(customers)) <= 0.05 * len(customers), month


@pytest.mark.parametrize("scale", SCALES)
def test_order_value_quantiles_within_rank_bound(spark, scale):
    base = data_dir(scale)
    values = defaultdict(lambda: defaultdict(int))
    for r in _exact(base, report_sql.LINE_AMOUNTS):
        values[r["year_month"]][r["order_id"]] += r["line_gross_amount"]
    got = revenue_reports.approx_order_value_quantiles(spark, base).collect()
    assert {r.year_month for r in got} == set(values) and got
    for r in got:
        ordered = sorted(values[r.year_month].values())
        assert r.n_orders == len(ordered)
        assert _rank_ok(ordered, r.p50, 0.5, len(ordered)), (r.year_month, "p50")
        assert _rank_ok(ordered, r.p90, 0.9, len(ordered)), (r.year_month, "p90")


@pytest.mark.parametrize("scale", SCALES)
def test_top_products_bounds(spark, scale):
    base = data_dir(scale)
    units = {r["product_id"]: r["units"] for r in _exact(base, report_sql.PRODUCT_UNITS)}
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in revenue_reports.approx_top_products_by_units(spark, base).collect()}
    must = {p for p, u in units.items() if u >= 0.01 * total}
    assert must and must <= set(got)
    for p, estimate in got.items():
        assert units[p] >= 0.005 * total
        assert abs(estimate - units[p]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_products_per_cohort_within_five_percent(spark, scale):
    base = data_dir(scale)
    cohort = {r["customer_id"]: r["cohort_month"] for r in _exact(base, report_sql.CUSTOMER_COHORT_BY_REVENUE)}
    products = defaultdict(set)
    for r in _exact(base, report_sql.LINE_AMOUNTS):
        products[cohort[r["customer_id"]]].add(r["product_id"])
    got = {r.cohort_month: r.products_estimate for r in revenue_reports.approx_distinct_products_per_cohort(spark, base).collect()}
    assert set(got) == set(products) and got
    for month, found in products.items():
        assert abs(got[month] - len(found)) <= 0.05 * len(found), month


@pytest.mark.parametrize("scale", SCALES)
def test_customer_net_deciles_within_rank_bound(spark, scale):
    base = data_dir(scale)
    nets = sorted(r["net_revenue"] for r in _exact(base, report_sql.REVENUE_BY_CUSTOMER))
    got = revenue_reports.approx_customer_net_quantiles(spark, base).collect()
    assert [r.decile for r in got] == list(range(1, 10))
    for r in got:
        assert _rank_ok(nets, r.net_at_decile, r.decile / 10, len(nets)), r.decile
