"""Jobs over any reporting period, any price and any arriving batch, on small invented feeds."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions.expressions import ReportPeriod, float_text
from orderlens.plans import revenue_reports
from orderlens.plans.incremental import CustomerMonthRevenue
from orderlens.plans.storage import new_version, work_root
from orderlens.schemas import ORDER_HEADERS, ORDER_LINES, RETURN_LINES
from tests.support import data_dir

ARRIVAL = dt.datetime(2024, 5, 1)


def test_prices_are_written_alike_at_every_size(spark):
    prices = ["0.00", "-1.50", "-24.99", "-9999999999999.50", "-12345678901234.50"]
    rows = spark.createDataFrame([(Decimal(p),) for p in prices], "price decimal(18,2)")
    assert [r[0] for r in rows.select(float_text(F.col("price"))).collect()] == ["0.0", "-1.5", "-24.99", "-9999999999999.5", "-12345678901234.5"]


def test_win_back_counts_buyers_of_earlier_years(spark):
    rows = revenue_reports.customer_reactivation(spark, data_dir("sf0.01")).collect()
    assert [r.year_month for r in rows] == [f"2024-{m:02d}" for m in range(1, 13)]
    assert all(r.reactivated_customers > 0 for r in rows)


def test_cohort_reports_follow_the_period(spark):
    months = revenue_reports.cohort_monthly_revenue(spark, data_dir("sf0.01"), ReportPeriod.year(2025)).select("year_month").distinct()
    assert {r[0][:4] for r in months.collect()} == {"2025"}


def test_incremental_revenue_takes_batches_without_revenue(spark):
    report = CustomerMonthRevenue(spark, f"{work_root(spark)}/batches-{new_version()}")

    def batch(name, headers, lines):
        return report.apply(
            name, spark.createDataFrame(headers, ORDER_HEADERS), spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame([], RETURN_LINES)
        )

    day = dt.date(2024, 4, 30)
    assert batch("empty", [], [])
    assert batch("cancelled", [(1, 7, day, "cancelled", ARRIVAL)], [(1, 5, 1, Decimal("2.00"), ARRIVAL)])
    assert batch("earlier", [(2, 7, dt.date(2023, 1, 1), "paid", ARRIVAL)], [(2, 5, 1, Decimal("2.00"), ARRIVAL)])
    assert report.report().count() == 0
    assert batch("sale", [(3, 7, day, "paid", ARRIVAL)], [(3, 5, 2, Decimal("2.50"), ARRIVAL)])
    assert [tuple(r)[:3] for r in report.report().collect()] == [(7, "2024-04", 5.0)]
    assert not batch("sale", [], [])
