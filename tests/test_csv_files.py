"""CSV drop folders: an exact round trip of the raw tables, and malformed rows set aside."""

import os
import tempfile

from pyspark.sql import functions as F

from orderlens.operators import revenue
from orderlens.operators.base_tables import BaseTables
from orderlens.sources.csv_files import CSV_FILES, read_csv_folder, write_csv_folder
from orderlens.sources.raw import RawTables
from tests.support import assert_rows_equal, data_dir, spark_rows


def test_round_trip_gives_the_same_tables_and_revenue(spark):
    base = data_dir("odd")
    raw = RawTables.read(spark, base)
    folder = os.path.join(tempfile.mkdtemp(prefix="orderlens-csv-"), "drop")
    write_csv_folder(raw, folder)
    back, rejects = read_csv_folder(spark, folder)
    assert rejects.count() == 0
    for name in CSV_FILES:
        columns = [c for c in getattr(raw, name).columns if c != "loaded_at"]
        # Empty text reads back as NULL; everything else, spaces and tabs included, exactly.
        expected = getattr(raw, name).select(
            *[F.when(F.col(c) != "", F.col(c)).alias(c) if c == "status" else F.col(c) for c in columns]
        )
        assert_rows_equal(spark_rows(getattr(back, name).select(*columns)), spark_rows(expected), name)
    # Without arrival times, ties between repeated order rows are settled by the other columns,
    # so compare revenue over order rows that are unambiguous: one valid row per order id.
    unique = raw.order_headers.groupBy("order_id").count().where("count = 1").select("order_id")

    def report(tables: RawTables):
        base_tables = BaseTables.from_raw(tables)
        orders = base_tables.orders.join(unique, "order_id", "left_semi")
        lines = revenue.valued_lines(orders, base_tables.items, base_tables.returns)
        return revenue.revenue_monthly_by_customer(lines)

    expected = spark_rows(report(raw))
    assert expected
    assert_rows_equal(spark_rows(report(back)), expected, "revenue")


def test_malformed_rows_are_set_aside_with_their_text(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-csv-bad-")
    # Made-up files for the test, with odd rows: an empty field, a bad number, a bad date.
    files = {
        "customers.csv": "customer_id,signup_date\n1,2024-01-05\n2,\nx3,2024-02-01\n",
        "orders.csv": "order_id,customer_id,order_date,status\n10,1,2024-03-01,paid\n11,2,2024-13-45,paid\n",
        "order_items.csv": "order_id,product_id,qty,unit_price\n10,5,2,9.99\n10,6,,\n10,7,two,1.00\n",
        "returns.csv": "order_id,product_id,returned_qty\n10,5,1\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    tables, rejects = read_csv_folder(spark, folder)
    assert sorted((r.table_name, r.raw_line) for r in rejects.collect()) == [
        ("order_headers", "11,2,2024-13-45,paid"),
        ("order_lines", "10,7,two,1.00"),
        ("shoppers", "x3,2024-02-01"),
    ]
    assert tables.shoppers.where(F.col("signup_date").isNull()).count() == 1
    items = {r.product_id: r for r in tables.order_lines.collect()}
    assert set(items) == {5, 6} and items[6].qty is None and items[6].unit_price is None
    assert tables.order_headers.count() == 1 and tables.return_lines.count() == 1


def test_whole_run_from_csv_files_to_an_output_folder(spark):
    from orderlens.plans import loading
    from orderlens.plans.inputs import ReportInputs

    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="orderlens-csv-run-")
    folder = os.path.join(root, "drop")
    write_csv_folder(RawTables.read(spark, base), folder)
    out = os.path.join(root, "out")
    result = loading.run_reports_from_csv(spark, folder, out)
    written = dict(result.manifest)
    assert set(written) == set(loading.REPORTS) and all(n > 0 for n in written.values())
    assert loading.current_run(spark, folder, out)["version"] == result.run_id
    # CSV files carry no arrival times and read empty text as NULL; the same tables with those two
    # changes must give exactly the same report.
    raw = RawTables.read(spark, base)
    no_times = RawTables(
        shoppers=raw.shoppers,
        order_headers=raw.order_headers.withColumn("loaded_at", F.lit(None).cast("timestamp")).withColumn(
            "status", F.when(F.col("status") != "", F.col("status"))
        ),
        order_lines=raw.order_lines.withColumn("loaded_at", F.lit(None).cast("timestamp")),
        return_lines=raw.return_lines.withColumn("loaded_at", F.lit(None).cast("timestamp")),
    )
    expected = revenue.revenue_monthly_by_customer(ReportInputs(no_times).lines)
    monthly = loading.read_run_report(spark, folder, "revenue_monthly_by_customer", expected.schema, out)
    assert_rows_equal(spark_rows(monthly), spark_rows(expected), "revenue from CSV")


def test_preview_of_either_cohort_report(spark):
    from orderlens.plans import revenue_reports

    base = data_dir("sf0.001")
    for report in ("cohort_monthly_revenue", "cohort_retention_proxy"):
        rows = revenue_reports.report_preview(spark, base, report=report).collect()
        assert 0 < len(rows) <= 10
        keys = [(r.cohort_month, r.year_month) for r in rows]
        assert keys == sorted(keys)
