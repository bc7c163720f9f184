"""Stored tables, clustered layout, CSV export, views and the whole report run."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import posting
from orderlens.plans import loading, loading_sql, revenue_reports
from orderlens.plans.storage import TableStore
from orderlens.schemas import ISSUES
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, spark_rows


def test_base_table_load_replaces_on_rerun(spark):
    base = data_dir("sf0.001")
    first = spark_rows(loading.base_table_load(spark, base))
    second = spark_rows(loading.base_table_load(spark, base))
    assert first == second
    by_table = {r[0]: r for r in first}
    assert by_table["orders"][2] == revenue_reports.stored_orders(spark, base).count()
    assert by_table["customers"][2] == revenue_reports.stored_customers(spark, base).count()
    for name, read, stored, rejected in first:
        assert read - stored == rejected >= 0
    store = TableStore.for_dataset(spark, base, "base")
    assert len(store.commits("orders")) >= 2
    assert store.read("orders").count() == by_table["orders"][2]


def test_clustered_tables_join_without_shuffle(spark):
    base = data_dir("sf0.001")
    rows = {r.table_name: r.rows_stored for r in loading.clustered_layout(spark, base).collect()}
    assert rows["orders"] == revenue_reports.stored_orders(spark, base).count()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(loading.clustered_table(base, "orders")).join(
            spark.table(loading.clustered_table(base, "order_items")), "order_id"
        )
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_csv_export_round_trip_and_overwrite(spark):
    base = data_dir("sf0.001")
    first = {r.report_name: r.rows_written for r in loading.csv_export(spark, base).collect()}
    second = {r.report_name: r.rows_written for r in loading.csv_export(spark, base).collect()}
    assert first == second and set(first) == set(loading.REPORTS)
    exported = loading.read_exported_report(spark, base, "revenue_by_customer", revenue_reports.revenue_by_customer(spark, base).schema)
    assert_rows_equal(spark_rows(exported), spark_rows(revenue_reports.revenue_by_customer(spark, base)), "csv")
    issues = loading.read_exported_report(spark, base, "dq_issues", ISSUES)
    assert issues.where(F.col("order_id").isNull()).count() > 0
    assert issues.count() == first["dq_issues"]


def test_report_views_equal_queries(spark):
    base = data_dir("sf0.001")
    counts = {r.view_name: r.row_count for r in loading.report_views(spark, base).collect()}
    assert counts["revenue_by_customer"] == revenue_reports.revenue_by_customer(spark, base).count()
    assert_rows_equal(
        spark_rows(spark.sql("SELECT * FROM cohort_monthly_revenue")),
        spark_rows(revenue_reports.cohort_monthly_revenue(spark, base)),
        "view",
    )


def test_stopped_run_is_never_published_and_rerun_is_complete(spark):
    base = data_dir("sf0.001")
    clean = {r.report_name: r.rows_written for r in loading.full_report_run(spark, base).collect()}
    before = loading.current_run(spark, base)
    try:
        loading.run_reports(spark, base, stop_after=7)
        raise AssertionError("the drill should stop")
    except loading.RunInterrupted:
        pass
    assert loading.current_run(spark, base) == before
    restarted = {r.report_name: r.rows_written for r in loading.report_run_restart(spark, base).collect()}
    assert restarted == clean
    report = loading.read_run_report(spark, base, "revenue_by_customer", revenue_reports.revenue_by_customer(spark, base).schema)
    assert_rows_equal(spark_rows(report), spark_rows(revenue_reports.revenue_by_customer(spark, base)), "run")


def test_clustered_layout_replaces_only_its_own_tables(spark):
    base = data_dir("sf0.001")
    taken = loading.clustered_table(base, "returns")
    loading.clustered_layout(spark, base)
    loading.clustered_layout(spark, base)
    spark.sql(f"DROP TABLE IF EXISTS {taken}")
    spark.sql(f"CREATE TABLE {taken} (x INT) USING parquet")
    try:
        try:
            loading.clustered_layout(spark, base)
            raise AssertionError("a table of another owner was replaced")
        except RuntimeError as error:
            assert "does not belong" in str(error)
        assert spark.table(taken).columns == ["x"]
    finally:
        spark.sql(f"DROP TABLE {taken}")
        loading.clustered_layout(spark, base)


def test_two_datasets_have_their_own_clustered_tables_with_one_file_per_bucket(spark):
    for name in ("sf0.001", "odd"):
        base = data_dir(name)
        rows = {r.table_name: r.rows_stored for r in loading.clustered_layout(spark, base, buckets=4).collect()}
        assert rows["orders"] == revenue_reports.stored_orders(spark, base).count()
        assert len(spark.table(loading.clustered_table(base, "order_items")).inputFiles()) <= 4


def test_posting_csv_drops_matches_sql_and_posts_each_line_once(spark):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        store = loading.posting_store(spark, base)
        for run in range(2):
            assert assert_matches_sql(loading.csv_drop_posting_run(spark, base), base, loading_sql.CSV_DROP_POSTING_RUN, f"{scale} {run}") > 0
        lines = store.read("order_lines")
        assert lines.where("source_file is null").count() == revenue_reports.ReportInputs.read(spark, base).base.items.count()
        assert lines.where("source_file is not null").count() == loading.order_line_csv_load(spark, base).select("source_file", "line_no").distinct().count()
        assert store.read("quarantine").count() == loading.order_line_csv_rejects(spark, base).count()
        assert store.read("issue_log").where("issue_type = 'EXACT_DUPLICATE_ORDER_ITEM_ROW'").count() > 0


def test_effect_of_posted_lines_by_hand(spark):
    row = "order_id long, product_id long, qty long, unit_price decimal(18,2), source_file string, line_no long"
    good = spark.createDataFrame([(1, 1, 1, Decimal(9), "a", 1), (1, 1, 1, Decimal(9), "a", 1), (1, 2, 4, Decimal(2), "a", 2), (8, 1, 1, None, "b", 1)], row)
    posted = posting.posted_lines(good.where("source_file = 'b'"))
    posted = posting.posted_lines(good, posted)
    assert posted.count() == 3
    lines = posted.unionByName(spark.createDataFrame([(1, 1, 2, Decimal(5), None, None)], row))
    paid = spark.createDataFrame([(1, 7, dt.date(2024, 3, 1)), (2, 7, dt.date(2024, 4, 1))], "order_id long, customer_id long, order_date date")
    returns = spark.createDataFrame([(1, 1, 1), (1, 2, 1)], "order_id long, product_id long, returned_qty long")
    # Product 1: 2 at 5 become 3 at 9, and the one returned is worth 9. Product 2 had no sale before.
    assert spark_rows(posting.posting_effect(paid, lines, returns)) == [("2024-03", 2, 10.0, 35.0, 5.0, 24.0)]
