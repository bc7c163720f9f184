"""Arrival-time jobs: batch merges equal a one-shot recomputation, replays change nothing."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import history
from orderlens.plans import history_jobs, history_sql, parts
from orderlens.plans.history_jobs import CurrentOrders, OrderHistory
from orderlens.plans.incremental import CustomerMonthRevenue
from orderlens.plans.storage import TableStore, new_version, work_root
from orderlens.sources.raw import RawTables, read_table
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, spark_rows

UTC = dt.timezone.utc


def test_orders_upsert_latest_matches_sql(spark):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        n = assert_matches_sql(history_jobs.orders_upsert_latest(spark, base), base, history_sql.ORDERS_UPSERT_LATEST, scale)
        assert n > 0


def test_current_orders_any_batching_and_replay(spark):
    base = data_dir("odd")
    headers = read_table(spark, base, "order_headers")
    expected = spark_rows(history.latest_valid_orders(headers))
    # Batches out of arrival order, split by order id parity, with one batch replayed.
    table = CurrentOrders(TableStore(spark, f"{work_root(spark)}/test-current/{new_version()}"))
    odd = headers.where(F.col("order_id") % 2 == 1)
    even = headers.where(F.col("order_id") % 2 == 0)
    for batch in (even, odd, even):
        table.merge(batch)
    assert_rows_equal(spark_rows(table.read()), expected, "batched")


def test_order_status_history_matches_sql(spark):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        df = history_jobs.order_status_history(spark, base)
        n = assert_matches_sql(df, base, history_sql.ORDER_STATUS_HISTORY, scale)
        assert n > 0


def test_order_history_replay_and_last_version_is_current(spark):
    base = data_dir("odd")
    headers = read_table(spark, base, "order_headers")
    table = OrderHistory(TableStore(spark, f"{work_root(spark)}/test-history/{new_version()}"))
    late = headers.where(F.col("loaded_at") >= F.lit(dt.datetime(2024, 6, 1, tzinfo=UTC)))
    early = headers.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 6, 1, tzinfo=UTC)))
    for batch in (late, early, late):
        table.merge(batch)
    rows = table.read()
    expected = history.order_versions(history.order_events(headers))
    assert_rows_equal(spark_rows(rows), spark_rows(expected), "history")
    # A later identical re-send moves updated_at but adds no version, so only the values agree.
    values = ["order_id", "customer_id", "order_date", "status"]
    current = rows.where("is_current").select(*values)
    assert_rows_equal(spark_rows(current), spark_rows(history.latest_valid_orders(headers).select(*values)), "current")


def test_monthly_revenue_restatement_matches_sql(spark):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        df = history_jobs.monthly_revenue_restatement(spark, base)
        n = assert_matches_sql(df, base, history_sql.MONTHLY_REVENUE_RESTATEMENT, scale)
        assert n > 0


def test_incremental_refresh_matches_snapshot(spark):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        df = history_jobs.revenue_report_incremental_refresh(spark, base)
        n = assert_matches_sql(df, base, history_sql.REVENUE_REPORT_INCREMENTAL_REFRESH, scale)
        assert n > 0


def test_incremental_refresh_ignores_replayed_batch_and_keeps_other_rows(spark):
    base = data_dir("sf0.001")
    raw = RawTables.read(spark, base)
    report = CustomerMonthRevenue(spark, f"{work_root(spark)}/test-incremental/{new_version()}")
    t1, t2 = dt.datetime(2024, 10, 1, tzinfo=UTC), dt.datetime(2024, 11, 1, tzinfo=UTC)
    assert history_jobs.apply_arrival_window(report, raw, None, t1)
    before = {(r.customer_id, r.year_month): r for r in report.report().collect()}
    assert history_jobs.apply_arrival_window(report, raw, t1, t2)
    first_state = report.state()
    assert not history_jobs.apply_arrival_window(report, raw, t1, t2)
    assert report.state() == first_state
    after = {(r.customer_id, r.year_month): r for r in report.report().collect()}
    changed = {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    touched = (
        raw.arrived_between(t1, t2).order_headers.select("order_id")
        .unionByName(raw.arrived_between(t1, t2).order_lines.select("order_id"))
        .unionByName(raw.arrived_between(t1, t2).return_lines.select("order_id"))
    )
    touched_months = set()
    for cut in (t1, t2):
        snapshot_orders = history.first_valid_orders(raw.arrived_before(cut).order_headers)
        touched_months |= {
            (r.customer_id, r.ym)
            for r in snapshot_orders.join(touched.distinct(), "order_id")
            .select("customer_id", F.date_format("order_date", "yyyy-MM").alias("ym"))
            .collect()
        }
    assert changed, "the month of arrivals should change some customer-months"
    assert changed <= touched_months, "only customer-months of touched orders may change"


def _versions_changed(before, after):
    return {(name, part) for name in after for part in before[name].keys() | after[name].keys() if before[name].get(part) != after[name].get(part)}


def test_a_batch_of_one_order_rewrites_only_its_range(spark):
    raw = RawTables.read(spark, data_dir("sf0.001"))
    ids = [r.order_id for r in raw.order_headers.where("status = 'paid' and year(order_date) = 2024").select("order_id").distinct().orderBy("order_id").collect()]
    order, part = ids[len(ids) // 2], str(ids[len(ids) // 2] // 100)
    root = f"{work_root(spark)}/test-ranges/{new_version()}"
    one = F.col("order_id") == order

    for table, name in ((CurrentOrders(TableStore(spark, f"{root}/current"), 100), "orders"), (OrderHistory(TableStore(spark, f"{root}/history"), 100), "history")):
        table.merge(raw.order_headers)
        rows, before = spark_rows(table.read()), table.tables.versions()
        assert len(before[name]) > 10
        table.merge(raw.order_headers.where(one))
        assert {p for _, p in _versions_changed(before, table.tables.versions())} == {part}
        assert_rows_equal(spark_rows(table.read()), rows, name)

    report = CustomerMonthRevenue(spark, f"{root}/report", orders_per_range=100)
    report.apply("all", raw.order_headers, raw.order_lines, raw.return_lines)
    before = report.state()
    total = report.report().agg(F.sum("gross_revenue")).first()[0]
    sold = raw.order_lines.limit(1).select(F.lit(order).alias("order_id"), F.lit(-1).cast("long").alias("product_id"), F.lit(2).cast("long").alias("qty"), F.lit(5).cast("decimal(18,2)").alias("unit_price"), "loaded_at")
    none = raw.order_headers.where("false"), raw.return_lines.where("false")
    for batch in range(3):
        report.apply(f"line {batch}", none[0], sold, none[1])
    after = report.state()
    changed = _versions_changed(before, after)
    assert {p for name, p in changed if name == "order_lines"} == {part}
    assert len(changed) == 2  # that range, and one month of the report
    assert {name: len(parts) for name, parts in before.items()} == {name: len(parts) for name, parts in after.items()}
    assert abs(report.report().agg(F.sum("gross_revenue")).first()[0] - total - 30) < 0.01


def test_added_rows_leave_stored_ones_unshuffled_and_files_few(spark, tmp_path, monkeypatch):
    schema = T.StructType([T.StructField("order_id", T.LongType())])
    tables = parts.PartedTables(TableStore(spark, str(tmp_path)), {"lines": (schema, parts.order_range(10))})
    monkeypatch.setattr(parts, "FILES_PER_PART", 3)
    written, replace = [], tables._replace
    monkeypatch.setattr(tables, "_replace", lambda name, versions, rows, own: (written.append(rows), replace(name, versions, rows, own)))
    versions = {"lines": {}}
    for batch in range(8):
        tables.add("lines", versions, spark.createDataFrame([(batch,), (10 + batch,)], schema))
        assert len(tables.read("lines", versions).inputFiles()) <= 2 * (3 + 1)
    assert sorted(row[0] for row in tables.read("lines", versions).collect()) == [*range(8), *range(10, 18)]
    plan = written[1]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("RebalancePartitions")
