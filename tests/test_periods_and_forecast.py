"""Stored reports of several periods, and the forecast of customer value."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions.expressions import ReportPeriod
from orderlens.operators import customer_value
from orderlens.plans import loading, model_jobs, revenue_reports
from tests.support import assert_rows_equal, spark_rows

D = dt.date.fromisoformat
FIRST, LATER = ReportPeriod(D("2023-01-01"), D("2024-01-01")), ReportPeriod(D("2023-11-15"), D("2024-03-10"))
NO_SALES = ReportPeriod(D("1999-01-01"), D("2000-01-01"))


def test_each_period_equals_its_own_report_run(spark, sf0001):
    summary = loading.report_backfill_by_period(spark, sf0001, [FIRST, LATER, NO_SALES]).collect()
    assert len(summary) == 12
    for period in (FIRST, LATER):  # the two overlap, and one starts and ends within a month
        for name in loading.REPORTS[1:]:
            report = spark_rows(getattr(revenue_reports, name)(spark, sf0001, period))
            assert_rows_equal(spark_rows(loading.read_period_report(spark, sf0001, period, name)), report, name)
            assert (period.start, period.end, name, len(report)) in {tuple(row)[:4] for row in summary}
        assert len({row.total_net for row in summary if row.period_start == period.start}) == 2  # one total, and none for retention
    assert [(r.rows_written, r.total_net) for r in summary if r.period_start == NO_SALES.start] == [(0, 0.0)] * 3 + [(0, None)]


def test_a_period_run_again_leaves_the_others(spark, sf0001):
    versions = {p: loading.period_store(spark, sf0001, p).current_version("reports") for p in (FIRST, LATER)}
    once = loading.report_backfill_by_period(spark, sf0001, [LATER]).collect()
    assert once == loading.report_backfill_by_period(spark, sf0001, [LATER, LATER]).collect()
    assert loading.period_store(spark, sf0001, FIRST).current_version("reports") == versions[FIRST]
    assert loading.period_store(spark, sf0001, LATER).current_version("reports") != versions[LATER]


def test_features_by_hand(spark):
    months = [(1, "2024-12", 100, 20), (1, "2024-09", 40, 0), (2, "2024-01", 10, 30)]
    rows = [(c, m, Decimal(g), Decimal(r), Decimal(g - r)) for c, m, g, r in months]
    table = spark.createDataFrame(rows, "customer_id long, year_month string, gross decimal(38,2), returned decimal(38,2), net decimal(38,2)")
    found = {r.customer_id: r for r in customer_value.value_features(table, D("2025-01-01")).collect()}
    assert (found[1].past_average, found[1].months_since_last, found[1].bought_recently) == (30.0, 1.0, 1.0)
    assert abs(found[1].returned_share - 20 / 140) < 1e-12
    assert (found[2].past_average, found[2].months_since_last, found[2].log_year, found[2].returned_share) == (-5.0, 12.0, 0.0, 1.0)
    assert customer_value.months_from(D("2025-01-01"), -13) == D("2023-12-01")


def test_forecast_beats_the_past_average_on_later_months(spark, sf001):
    start = D("2025-01-01")
    forecast = model_jobs.customer_value_forecast(spark, sf001, start)
    outcomes = model_jobs.customer_value_outcomes(spark, sf001, start)
    judged = forecast.join(outcomes, "customer_id", "left").fillna(0.0, ["net"])
    errors = [F.avg(F.abs(F.col("net") - F.col(guess))) for guess in ("expected_net", "past_average")]
    model, average = judged.agg(*errors).first()
    assert model < 0.7 * average
    assert forecast.where("purchase_chance < 0 or purchase_chance > 1 or expected_net < 0").count() == 0
