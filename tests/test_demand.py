"""The forecast of ordered units, by hand and on weeks that the model hasn't seen."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators import demand
from orderlens.plans import model_jobs

D = dt.date.fromisoformat
START = D("2025-01-06")


def test_which_units_count(spark):
    orders = [(1, "2024-12-30", "paid"), (2, "2024-12-30", "cancelled"), (3, "2025-01-06", "paid"), (4, "2024-01-08", "pending"), (5, "2024-01-07", "paid")]
    items = [(1, 7, 2), (1, 7, 3), (1, 8, None), (1, 8, -1), (2, 7, 5), (3, 7, 5), (4, 9, 4), (5, 9, 4), (6, 9, 1)]
    found = demand.ordered_units(
        spark.createDataFrame([(o, D(day), status) for o, day, status in orders], "order_id long, order_date date, status string"),
        spark.createDataFrame(items, "order_id long, product_id long, qty long"),
        START - dt.timedelta(weeks=52),
        START,
    )
    assert sorted(map(tuple, found.collect())) == [(7, 2, D("2024-12-30")), (7, 3, D("2024-12-30")), (9, 4, D("2024-01-08"))]


def _lines(spark, *rows):
    return spark.createDataFrame([(p, n, START - dt.timedelta(days=ago)) for p, n, ago in rows], "product_id long, units long, order_date date")


def test_averages_and_week_shares_by_hand(spark):
    lines = _lines(spark, (1, 4, 28), (1, 900, 29), (2, 1, 92), *[(3, 1, 364)] * 60, *[(3, 1, 350)] * 40)
    averages = {r.product_id: tuple(r)[1:] for r in demand.product_averages(lines, START, most=9.0).collect()}
    assert averages == {1: (1.0, 1.0, 13 / 52), 2: (0.0, 0.0, 1 / 52), 3: (0.0, 0.0, 100 / 52)}
    shares = {r.week: r.share for r in demand.week_shares(lines, START).collect()}
    assert shares == {0: 160 / 500, 1: 100 / 500, 2: 140 / 500, 3: 100 / 500}
    assert {r.share for r in demand.week_shares(lines.limit(0), START).collect()} == {0.25}


def test_forecast_beats_the_past_average_on_later_weeks(spark, sf001):
    start = D("2025-06-02")
    forecast = model_jobs.product_demand_forecast(spark, sf001, start)
    ordered = model_jobs.ordered_units(spark, sf001, start, start + dt.timedelta(weeks=4))
    week = F.date_add(F.lit(start), (F.floor(F.date_diff("order_date", F.lit(start)) / 7) * 7).cast("int")).alias("week_start")
    usual = F.sum(F.least("units", F.lit(7))).alias("units")  # 99.5 % of lines have at most 7 units
    judged = forecast.join(ordered.groupBy("product_id", week).agg(usual), ["product_id", "week_start"], "left").fillna(0, ["units"])
    errors = [F.avg((F.col("units") - F.col(guess)) ** 2) for guess in ("expected_units", "past_average")]
    model, average, came, expected = judged.agg(*errors, F.sum("units"), F.sum("expected_units")).first()
    assert model < 0.5 * average
    assert 0.7 * came < expected < 1.4 * came
    assert forecast.where("expected_units < 0").count() == 0
    assert forecast.groupBy("product_id").count().where("count <> 4").count() == 0
