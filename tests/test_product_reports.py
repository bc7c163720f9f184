"""Product and buyer jobs: against reference SQL on generated tables, and on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import activity, affinity, catalogue, growth, returned_goods
from orderlens.plans import product_reports, product_sql
from orderlens.schemas import CATALOG_ENTRIES, RETURN_SLIPS
from tests.support import assert_matches_sql, data_dir, spark_rows

CASES = {
    "product_affinity_pairs": (product_reports.product_affinity_pairs, product_sql.PRODUCT_AFFINITY_PAIRS),
    "cross_sell_recommendations": (product_reports.cross_sell_recommendations, product_sql.CROSS_SELL_RECOMMENDATIONS),
    "category_margin_by_month": (product_reports.category_margin_by_month, product_sql.CATEGORY_MARGIN_BY_MONTH),
    "rolling_active_buyers": (product_reports.rolling_active_buyers, product_sql.ROLLING_ACTIVE_BUYERS),
    "revenue_impact_of_line_errors": (product_reports.revenue_impact_of_line_errors, product_sql.REVENUE_IMPACT_OF_LINE_ERRORS),
    "returns_by_reason_and_week": (product_reports.returns_by_reason_and_week, product_sql.RETURNS_BY_REASON_AND_WEEK),
    "return_slip_reconciliation": (product_reports.return_slip_reconciliation, product_sql.RETURN_SLIP_RECONCILIATION),
    "return_reserve_by_month": (product_reports.return_reserve_by_month, product_sql.RETURN_RESERVE_BY_MONTH),
    "repeat_purchase_curve": (product_reports.repeat_purchase_curve, product_sql.REPEAT_PURCHASE_CURVE),
    "revenue_change_drivers": (product_reports.revenue_change_drivers, product_sql.REVENUE_CHANGE_DRIVERS),
}
D = dt.date.fromisoformat


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    base = data_dir(scale)
    assert assert_matches_sql(job(spark, base), base, sql, f"{name}@{scale}") > 0


def bought(spark, baskets):
    rows = [(order, customer, product) for order, (customer, products) in enumerate(baskets) for product in products]
    return spark.createDataFrame(rows, "order_id long, customer_id long, product_id long")


def test_pairs_of_a_basket_larger_than_a_group(spark):
    large = list(range(200))
    pairs = affinity.product_affinity_pairs(bought(spark, [(1, large), (2, large), (3, [5, 7]), (4, [900, 901])]))
    counted = {(row.product_a, row.product_b): row for row in pairs.collect()}
    assert set(counted) == {(a, b) for a in large for b in large if a < b}  # 900 and 901 met only once
    assert tuple(counted[5, 7]) == (5, 7, 3, 3, 3, 3 * 4 / 9)
    assert counted[5, 8].orders_together == 2


def test_support_is_compared_exactly(spark):
    table = bought(spark, [(1, [1, 2])] * 3 + [(2, [3, 4])] * 2 + [(3, [9])] * 5)
    assert {(p.product_a, p.product_b) for p in affinity.product_affinity_pairs(table, 0.3).collect()} == {(1, 2)}


def test_recommendations_by_hand(spark):
    table = bought(spark, [(1, [1]), (2, [1, 2]), (3, [9])])
    pairs = spark.createDataFrame([(1, 2, 5), (1, 3, 4), (2, 3, 3), (1, 4, 4), (7, 8, 9)], "product_a long, product_b long, orders_together long")
    assert sorted(spark_rows(affinity.cross_sell_recommendations(table, pairs, 2))) == [(1, 1, 2, 5), (1, 2, 3, 4), (2, 1, 3, 7), (2, 2, 4, 4)]


def test_recommendation_scores_are_not_shuffled(spark):
    found = product_reports.cross_sell_recommendations(spark, data_dir("sf0.01"))
    ranking, join, _ = found._jdf.queryExecution().executedPlan().toString().partition("BroadcastHashJoin")
    assert join and "Window" in ranking and "Exchange" not in ranking


def test_catalogue_entry_in_force(spark):
    days = spark.createDataFrame([(1, D("2024-01-01")), (1, D("2024-02-01")), (1, D("2024-02-02")), (2, D("2024-02-01"))], "product_id long, order_date date")
    entries = [(1, 1, D("2024-01-15"), "a", None, None), (3, 1, D("2024-02-01"), None, None, None), (2, 1, D("2024-02-01"), "b", None, None)]
    entries.append((4, 1, D("2024-02-02"), "c", None, None))
    found = catalogue.with_entry_in_force(days, spark.createDataFrame(entries, CATALOG_ENTRIES))
    rows = {(r.product_id, str(r.order_date)): r.entry for r in found.collect()}
    assert rows[1, "2024-01-01"] is None and rows[2, "2024-02-01"] is None
    assert rows[1, "2024-02-01"].category is None  # entry 3 was published last and names no category
    assert rows[1, "2024-02-02"].category == "c"


def test_line_corrections_name_their_reason(spark):
    lines = [(1, 1, 2, Decimal(5))] * 3 + [(1, 1, 1, Decimal(900)), (1, 2, None, None), (1, 2, None, None), (1, 3, 1, Decimal(900))]
    items = spark.createDataFrame(lines, "order_id long, product_id long, qty long, unit_price decimal(18,2)")
    entries = spark.createDataFrame([(1, 1, D("2023-01-01"), "a", Decimal(6), None), (2, 3, D("2023-01-01"), "a", Decimal(90), None)], CATALOG_ENTRIES)
    judged = catalogue.judged_lines(items, entries)
    found = {(r.product_id, r.qty, r.reason): (r.rows_dropped, r.new_price) for r in catalogue.line_corrections(judged).collect()}
    assert found == {(1, 2, "repeated line"): (2, None), (1, 1, "absurd price"): (0, Decimal(6)), (2, None, "repeated line"): (1, None)}
    paid = spark.createDataFrame([(1, D("2024-05-01"))], "order_id long, order_date date")
    report = catalogue.revenue_impact_of_line_errors(judged, paid).collect()
    assert [tuple(r) for r in report] == [("2024-05", 7 * 900 + 900.0, 3 * 900 + 900.0, 3 * 6 + 900.0)]


def test_buyers_around_the_edges_of_the_period(spark):
    orders = [(1, D("2023-12-31"), "paid"), (1, D("2024-01-03"), "paid"), (1, D("2024-01-03"), "paid"), (2, D("2024-01-01"), "paid")]
    orders += [(3, D("2023-12-03"), "paid"), (4, D("2023-12-02"), "paid"), (5, D("2025-01-01"), "paid"), (6, D("2024-01-01"), "pending")]
    rows = activity.rolling_active_buyers(spark.createDataFrame(orders, "customer_id long, order_date date, status string")).collect()
    assert len(rows) == 366
    assert tuple(rows[0])[1:] == (1, 2, 3)  # the purchase of 3 December is 30 days old, that day included
    assert tuple(rows[1])[1:] == (0, 2, 2)
    assert tuple(rows[2])[1:] == (1, 2, 2)
    assert tuple(rows[-1])[1:] == (0, 0, 0)


def test_slips_sent_again_count_once(spark):
    slip = (1, 10, 1, 2, D("2024-01-02"), " Damaged\t")
    slips = [slip, slip, (2, 10, 1, 3, D("2024-01-09"), "damaged"), (3, 10, 1, 1, None, None), (4, 10, 1, None, None, None), (5, 10, 2, 1, None, "x"), (6, 10, 1, 0, D("2024-01-01"), " ")]
    items = spark.createDataFrame([(10, 1, Decimal(4)), (10, 1, Decimal(5))], "order_id long, product_id long, unit_price decimal(18,2)")
    paid = spark.createDataFrame([(10, D("2024-01-02"))], "order_id long, order_date date")
    report = returned_goods.returns_by_reason_and_week(spark.createDataFrame(slips, RETURN_SLIPS), items, paid)
    assert set(spark_rows(report)) == {("damaged", 0, 1, 2, 10.0), ("damaged", 1, 1, 3, 15.0), ("unknown", None, 1, 1, 5.0), ("unknown", -1, 1, 0, 0.0)}


def test_slips_and_recorded_returns_that_disagree(spark):
    slips = [(1, 10, 1, 2, None, None), (1, 10, 1, 2, None, None), (2, 10, 2, 1, None, None), (3, 10, 3, None, None, None)]
    items = spark.createDataFrame([(10, 1, Decimal(4)), (10, 3, None)], "order_id long, product_id long, unit_price decimal(18,2)")
    returns = spark.createDataFrame([(10, 1, 2), (10, 1, 2), (10, 3, 5), (11, 1, 0)], "order_id long, product_id long, returned_qty long")
    found = spark_rows(returned_goods.return_slip_reconciliation(spark.createDataFrame(slips, RETURN_SLIPS), items, returns))
    assert sorted(found) == [(10, 1, 4, 2, 2, 8.0), (10, 2, 0, 1, -1, 0.0), (10, 3, 5, 0, 5, 0.0)]


def test_returns_still_to_come_by_hand(spark):
    orders = spark.createDataFrame([(m, 1, D(f"2024-{m:02d}-15"), "paid") for m in (1, 10, 11, 12)], "order_id long, customer_id long, order_date date, status string")
    items = spark.createDataFrame([(m, 1, 10, Decimal(10)) for m in (1, 10, 11, 12)], "order_id long, product_id long, qty long, unit_price decimal(18,2)")
    back = [(1, "2024-01-20", 1), (1, "2024-02-20", 1), (10, "2024-10-01", 1), (10, "2024-11-30", 2), (11, "2024-11-20", 2), (12, "2024-12-31", 4), (12, "2024-12-31", None)]
    returns = spark.createDataFrame([(o, 1, q, dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")) for o, day, q in back], "order_id long, product_id long, returned_qty long, loaded_at timestamp")
    report = {r[0]: tuple(r)[1:] for r in returned_goods.return_reserve_by_month(orders, items, returns, 2024).collect()}
    assert len(report) == 12 and report["2024-05"] == (0.0, 0.0, 0.0, 0.0)
    assert report["2024-01"] == (100.0, 20.0, 0.0, 80.0)
    # From age 0 to 1, the returns of January, October and November grew from 10 + 10 + 20 to 20 + 30 + 20; later they didn't.
    assert report["2024-11"] == (100.0, 20.0, 0.0, 80.0)
    assert report["2024-12"] == (100.0, 40.0, pytest.approx(40 * 0.75), pytest.approx(30.0))


def test_repeat_purchases_by_hand(spark):
    orders = [(1, "2024-01-01"), (1, "2024-01-01"), (1, "2024-01-11"), (2, "2024-01-05"), (2, "2024-01-25"), (2, "2024-01-26"), (3, "2024-01-31"), (4, "2024-12-31")]
    paid = spark.createDataFrame([(c, D(day)) for c, day in orders], "customer_id long, order_date date")
    assert [(*r[:4], round(r[4], 9)) for r in activity.repeat_purchase_curve(paid).collect()] == [
        ("2024-01", 10, 3, 1, round(1 / 3, 9)),
        ("2024-01", 20, 2, 1, round(2 / 3, 9)),
    ]


def test_drivers_of_a_change_by_hand(spark):
    rows = [(1, "2024-01-05", 10, 100), (1, "2024-02-05", 12, 180), (2, "2024-01-09", 1, 7), (3, "2024-02-09", 2, 30)]
    lines = spark.createDataFrame([(p, D(d), q, Decimal(g)) for p, d, q, g in rows], "product_id long, order_date date, qty long, line_gross_amount decimal(38,2)")
    report = {r[0]: tuple(r)[1:] for r in growth.revenue_change_drivers(lines).collect()}
    assert len(report) == 11
    assert report["2024-02"] == (103.0, 20.0, 60.0, 23.0)
    assert report["2024-03"] == (-210.0, 0.0, 0.0, -210.0)
    assert report["2024-12"] == (0.0, 0.0, 0.0, 0.0)
