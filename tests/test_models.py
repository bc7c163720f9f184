"""Propensity models: held-out quality on the feed, learning a planted signal, exact features."""

import datetime as dt
import decimal
import math

from pyspark.sql import functions as F

from orderlens.operators import history, propensity
from orderlens.functions.expressions import ReportPeriod
from orderlens.plans import model_jobs
from orderlens.plans.inputs import ReportInputs
from orderlens.sources.raw import RawTables
from tests.support import data_dir


def test_return_model_is_calibrated_on_held_out_lines(spark):
    scored = model_jobs.return_propensity_model(spark, data_dir("sf0.01"))
    assert scored.groupBy("order_id", "product_id").count().where("count > 1").count() == 0
    assert scored.where(~F.col("order_date").between(dt.date(2024, 7, 1), dt.date(2024, 12, 31))).count() == 0
    m = propensity.evaluate(scored, "returned", "return_probability")
    assert m["rows"] > 1000
    assert abs(m["mean_probability"] - m["rate"]) < 0.02
    assert m["log_loss"] <= m["base_log_loss"] * 1.02


def test_return_model_learns_a_planted_signal(spark):
    # Made-up rows for the test: lines of 5 or more units are always returned, smaller lines never,
    # plus odd lines with no price, a zero quantity and a duplicate recording.
    orders, items, returns = [], [], []
    day = dt.date(2023, 1, 1)
    for oid in range(1, 1201):
        date = day + dt.timedelta(days=oid % 700)
        orders.append((oid, oid % 50, date, "paid"))
        qty = 1 + (oid * 7) % 9
        price = None if oid % 97 == 0 else decimal.Decimal(10 + oid % 40)
        items.append((oid, 1000 + oid % 30, qty, price))
        if oid % 113 == 0:
            items.append((oid, 1000 + oid % 30, qty, price))
        items.append((oid, 2000, 0, decimal.Decimal(5)))
        if qty >= 5:
            returns.append((oid, 1000 + oid % 30, 1))
    o = spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, status string")
    i = spark.createDataFrame(items, "order_id long, product_id long, qty long, unit_price decimal(18,2)")
    r = spark.createDataFrame(returns, "order_id long, product_id long, returned_qty long")
    features = propensity.with_return_encodings(propensity.return_line_features(o, i, r))
    model = propensity.fit_logistic(features.where("role = 'train'"), propensity.RETURN_FEATURES, "returned")
    scored = propensity.score(model, features.where("role = 'test'"), ["order_id"], "returned", "p")
    assert propensity.evaluate(scored, "returned", "p")["auc"] > 0.95


def test_training_knows_no_later_returns(spark):
    orders = spark.createDataFrame([(1, 1, dt.date(2024, 6, 1), "paid"), (2, 1, dt.date(2024, 8, 1), "paid")], "order_id long, customer_id long, order_date date, status string")
    items = spark.createDataFrame([(1, 5, 1, None), (1, 6, 1, None), (2, 5, 1, None)], "order_id long, product_id long, qty long, unit_price decimal(18,2)")
    returns = spark.createDataFrame([(1, 5, 1), (1, 6, 1), (2, 5, 1)], "order_id long, product_id long, returned_qty long")
    features = propensity.return_line_features(orders, items, returns, known=returns.where("order_id = 1 and product_id = 6"))
    assert {(r.order_id, r.product_id): r.returned for r in features.collect()} == {(1, 5): 0.0, (1, 6): 1.0, (2, 5): 1.0}


def test_next_month_model_beats_chance_on_held_out_months(spark):
    scored = model_jobs.next_month_purchase_model(spark, data_dir("sf0.01"))
    assert scored.groupBy("customer_id", "year_month").count().where("count > 1").count() == 0
    assert scored.where((F.col("year_month") < "2024-07") | (F.col("year_month") > "2025-05")).count() == 0
    m = propensity.evaluate(scored, "bought_next_month", "purchase_probability")
    assert m["rows"] > 1000
    assert m["auc"] > 0.55


def test_customer_month_features_match_hand_computation(spark):
    # Made-up lines: customer 1 buys in Jan, Feb and Apr 2023 (two orders in Feb); customer 2 once.
    rows = [
        (1, 10, "2023-01", 100, 0),
        (1, 11, "2023-02", 50, 10),
        (1, 12, "2023-02", 50, 0),
        (1, 13, "2023-04", 20, 20),
        (2, 14, "2023-03", 0, 0),
    ]
    lines = spark.createDataFrame(
        [(c, o, ym, decimal.Decimal(g), decimal.Decimal(r)) for c, o, ym, g, r in rows],
        "customer_id long, order_id long, year_month string, line_gross_amount decimal(18,2), line_returned_amount decimal(18,2)",
    )
    got = {
        (r.customer_id, r.year_month): r
        for r in propensity.customer_month_features(lines, lines).collect()
    }
    assert [got[(1, m)].bought_next_month for m in ("2023-01", "2023-02", "2023-04")] == [1.0, 0.0, 0.0]
    assert got[(2, "2023-03")].bought_next_month == 0.0
    assert got[(1, "2023-04")].months_since_first == 3.0
    assert got[(1, "2023-04")].gap_months == 2.0
    assert got[(1, "2023-04")].active_last_3 == 2.0
    assert got[(1, "2023-02")].log_orders == math.log1p(2)
    assert got[(1, "2023-04")].return_share == 1.0
    assert got[(1, "2023-01")].role == "train"


def test_purchase_features_ignore_what_arrives_after_the_month(spark):
    # Made-up feed: a return of the January sale is recorded in January, a second one in February.
    # The order of February arrives in March.
    def at(month, day):
        return dt.datetime(2023, month, day, tzinfo=dt.timezone.utc)

    money = decimal.Decimal(10)
    raw = RawTables(
        shoppers=spark.createDataFrame([(1, dt.date(2023, 1, 1))], "customer_id long, signup_date date"),
        order_headers=spark.createDataFrame(
            [(1, 1, dt.date(2023, 1, 10), "paid", at(1, 10)), (2, 1, dt.date(2023, 2, 27), "paid", at(3, 1))],
            "order_id long, customer_id long, order_date date, status string, loaded_at timestamp",
        ),
        order_lines=spark.createDataFrame(
            [(1, 7, 4, money, at(1, 10)), (2, 7, 1, money, at(3, 1))],
            "order_id long, product_id long, qty long, unit_price decimal(18,2), loaded_at timestamp",
        ),
        return_lines=spark.createDataFrame(
            [(1, 7, 1, at(1, 31)), (1, 7, 2, at(2, 1))],
            "order_id long, product_id long, returned_qty long, loaded_at timestamp",
        ),
    )
    period = ReportPeriod(dt.date(2023, 1, 1), dt.date(2024, 1, 1))
    known = history.lines_known_by(raw, history.month_end_micros, period)
    row = propensity.customer_month_features(known, ReportInputs(raw, period).lines).collect()
    assert [(r.year_month, r.return_share, r.bought_next_month) for r in row] == [("2023-01", 0.25, 1.0)]


def test_order_lines_are_placed_once_for_the_return_features(spark):
    base = ReportInputs.read(spark, data_dir("sf0.001")).base
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = propensity.return_line_features(base.orders, base.items, base.returns)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # the orders, and their lines with the returns
