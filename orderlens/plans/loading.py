"""Jobs that store tables and reports: CSV ingest, base-table load, clustered layout, CSV export,
SQL views, and the whole report run with restart safety.

All outputs go through :class:`~orderlens.plans.storage.TableStore`, so a rerun replaces what
readers see without deleting anything first, and a run stopped part-way is never visible. The whole
report run goes one step further: all its tables and reports are written under one run folder and
become current together, through a single commit published after the last report is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod, year_month
from orderlens.operators import cohorts, constraints, posting, quality, revenue
from orderlens.operators.base_tables import BaseTables
from orderlens.plans.storage import TableStore, dataset_namespace, new_version, work_root
from orderlens.sources.csv_files import read_csv_folder
from orderlens.sources.csv_lines import classify_csv_lines, good_order_lines, rejected_order_lines
from orderlens.sources.raw import RawTables, read_table

BASE_TABLES = ("customers", "orders", "order_items", "returns")
REPORTS = (
    "dq_issues",
    "revenue_by_customer",
    "revenue_monthly_by_customer",
    "cohort_monthly_revenue",
    "cohort_retention_proxy",
)
MANIFEST = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("rows_written", T.LongType())])


# ---------------------------------------------------------------- order-line CSV text


def ingest_order_line_csv(spark: SparkSession, base_dir: str) -> TableStore:
    """Parse the raw CSV text once per write into a typed table and a quarantine table."""
    store = TableStore.for_dataset(spark, base_dir, "ingest")
    classified = classify_csv_lines(read_table(spark, base_dir, "order_line_csv"))
    store.write("order_lines_from_csv", good_order_lines(classified))
    store.write("order_line_csv_quarantine", rejected_order_lines(classified))
    return store


def order_line_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines parsed from the CSV text, read back from the stored table."""
    return ingest_order_line_csv(spark, base_dir).read("order_lines_from_csv")


def order_line_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected CSV lines with the first rule each breaks, read back from the quarantine table."""
    return ingest_order_line_csv(spark, base_dir).read("order_line_csv_quarantine")


def csv_drop_posting_run(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Posts dropped CSV lines to the order lines and shows how each month's revenue changes.

    Stores the combined ``order_lines``, where posted lines name their source, the ``quarantine`` of unreadable
    lines, and the ``issue_log`` over the combined lines. A line that an earlier run posted isn't posted again.
    """
    store = posting_store(spark, base_dir)
    inputs = BaseTables.from_raw(RawTables.read(spark, base_dir))
    classified = classify_csv_lines(read_table(spark, base_dir, "order_line_csv"))
    store.write("quarantine", rejected_order_lines(classified))
    earlier = store.read("order_lines").where("source_file is not null") if store.exists("order_lines") else None
    posted = posting.posted_lines(good_order_lines(classified), earlier)
    store.write("order_lines", inputs.items.unionByName(posted, allowMissingColumns=True))
    lines = store.read("order_lines")
    store.write("issue_log", quality.dq_issues(inputs.customers, inputs.orders, lines.drop(*posting.SOURCE), inputs.returns))
    return posting.posting_effect(revenue.paid_orders(inputs.orders, period), lines, inputs.returns)


def posting_store(spark: SparkSession, base_dir: str) -> TableStore:
    return TableStore.for_dataset(spark, base_dir, "posting")


# ---------------------------------------------------------------- base tables


def _base_frames(base: BaseTables) -> dict[str, DataFrame]:
    return {"customers": base.customers, "orders": base.orders, "order_items": base.items, "returns": base.returns}


def _raw_counts(raw: RawTables) -> dict[str, int]:
    tagged = (
        raw.shoppers.select(F.lit("customers").alias("t"))
        .unionByName(raw.order_headers.select(F.lit("orders").alias("t")))
        .unionByName(raw.order_lines.select(F.lit("order_items").alias("t")))
        .unionByName(raw.return_lines.select(F.lit("returns").alias("t")))
    )
    row = tagged.agg(*[F.count_if(F.col("t") == name).alias(name) for name in BASE_TABLES]).first()
    return {name: int(row[name]) for name in BASE_TABLES}


def store_base_tables(raw: RawTables, store: TableStore) -> BaseTables:
    """Write the four stored base tables (keys, required columns and statuses applied)."""
    for name, df in _base_frames(BaseTables.from_raw(raw)).items():
        store.write(name, df)
    return read_base_tables(store)


def read_base_tables(store: TableStore) -> BaseTables:
    return BaseTables(
        customers=store.read("customers"),
        orders=store.read("orders"),
        items=store.read("order_items"),
        returns=store.read("returns"),
    )


def _load_summary(spark: SparkSession, raw: RawTables, stored: BaseTables) -> DataFrame:
    read = _raw_counts(raw)
    kept = {name: df.count() for name, df in _base_frames(stored).items()}
    rows = [(name, read[name], kept[name], read[name] - kept[name]) for name in BASE_TABLES]
    schema = "table_name string, rows_read long, rows_stored long, rows_rejected long"
    return spark.createDataFrame(rows, schema)


def base_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw tables into stored base tables; report rows read, stored and rejected."""
    raw = RawTables.read(spark, base_dir)
    stored = store_base_tables(raw, TableStore.for_dataset(spark, base_dir, "base"))
    return _load_summary(spark, raw, stored)


def _path_part(location: str) -> str:
    """A location without its ``scheme:`` prefix, for comparing paths."""
    return location.split(":", 1)[1] if ":" in location.split("/", 1)[0] else location


def _release_registration(spark: SparkSession, table: str, owned_dir: str) -> None:
    """Remove the catalog entry ``table`` before it is registered again.

    Only an external table whose files lie under ``owned_dir`` (an earlier version of this layout)
    is released; dropping an external table removes the catalog entry and leaves its files. Any
    other table of that name is left alone and the layout stops.
    """
    if not spark.catalog.tableExists(table):
        return
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    location = _path_part(info.get("Location") or "").rstrip("/")
    if info.get("Type") != "EXTERNAL" or not location.startswith(_path_part(owned_dir).rstrip("/") + "/"):
        raise RuntimeError(f"table {table} exists and does not belong to this layout; not replacing it")
    spark.sql(f"DROP TABLE {table}")


def clustered_table(base_dir: str, name: str) -> str:
    """The catalog name of a clustered table (``orders``, ``order_items`` or ``returns``) of one dataset."""
    return f"{name}_by_order_{dataset_namespace(base_dir)}"


def clustered_layout(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Store orders, items and returns bucketed and sorted by order id (items and returns also by
    product id), so joins on order id between them read co-located buckets without a shuffle.

    The tables are registered in the session catalog under the names that ``clustered_table`` gives, over
    their stored files, one per bucket; ``buckets`` defaults to the session's shuffle partition count.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = TableStore.for_dataset(spark, base_dir, "clustered")
    base = BaseTables.from_raw(RawTables.read(spark, base_dir))
    layout = {
        "orders": (base.orders, ["order_id"]),
        "order_items": (base.items, ["order_id", "product_id"]),
        "returns": (base.returns, ["order_id", "product_id"]),
    }
    rows = []
    for name, (df, sort_keys) in layout.items():
        version = new_version()
        table = clustered_table(base_dir, name)
        _release_registration(spark, table, store.table_dir(name))
        (
            df.repartition(buckets, "order_id")
            .write.mode("errorifexists")
            .format("parquet")
            .bucketBy(buckets, "order_id")
            .sortBy(*sort_keys)
            .option("path", store.version_path(name, version))
            .saveAsTable(table)
        )
        store.publish(name, version, {"catalog_table": table, "buckets": buckets})
        rows.append((name, spark.table(table).count()))
    return spark.createDataFrame(rows, "table_name string, rows_stored long")


# ---------------------------------------------------------------- reports


def revenue_reports(customer_months: DataFrame, active_months: DataFrame) -> dict[str, DataFrame]:
    """The four revenue and cohort reports, all from totals per customer and month."""
    lines = revenue.months_as_lines(customer_months)
    return {
        "revenue_by_customer": revenue.revenue_by_customer(lines),
        "revenue_monthly_by_customer": revenue.revenue_monthly_by_customer(lines),
        "cohort_monthly_revenue": cohorts.cohort_monthly_revenue(customer_months),
        "cohort_retention_proxy": cohorts.cohort_retention_proxy(active_months),
    }


def report_frames(
    base: BaseTables, period: ReportPeriod = DEFAULT_PERIOD, store: TableStore | None = None
) -> dict[str, DataFrame]:
    """The issue log and the four revenue and cohort reports over the given base tables.

    With a ``store``, totals per customer and month are stored there first, so that order lines are valued
    once for all reports.
    """
    months = revenue.customer_month_totals(revenue.valued_lines(base.orders, base.items, base.returns, period))
    if store is not None:
        store.write("customer_months", months)
        months = store.read("customer_months")
    active_months = cohorts.customer_active_months(revenue.paid_orders(base.orders, period))
    issues = quality.dq_issues(base.customers, base.orders, base.items, base.returns)
    return {"dq_issues": issues, **revenue_reports(months, active_months)}


def write_csv_reports(reports: dict[str, DataFrame], store: TableStore) -> list[tuple[str, int]]:
    """Write each report as CSV with a header line; return data rows read back per report."""
    manifest = []
    for name, df in reports.items():
        store.write(name, df, fmt="csv", header="true")
        back = store.read(name, fmt="csv", schema=df.schema, header="true")
        manifest.append((name, back.count()))
    return manifest


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the issue log and four reports as CSV folders; a new export replaces the last."""
    base = BaseTables.from_raw(RawTables.read(spark, base_dir))
    store = TableStore.for_dataset(spark, base_dir, "exports")
    manifest = write_csv_reports(report_frames(base, store=store), store)
    return spark.createDataFrame(manifest, MANIFEST)


def read_exported_report(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return TableStore.for_dataset(spark, base_dir, "exports").read(name, fmt="csv", schema=schema, header="true")


def report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the issue summary and four reports as temporary views, replacing older ones."""
    base = BaseTables.from_raw(RawTables.read(spark, base_dir))
    frames = report_frames(base)
    views = {
        "dq_issues_summary": quality.dq_issues_summary(frames["dq_issues"]),
        "revenue_by_customer": frames["revenue_by_customer"],
        "revenue_monthly_by_customer": frames["revenue_monthly_by_customer"],
        "cohort_monthly_revenue": frames["cohort_monthly_revenue"],
        "cohort_retention_proxy": frames["cohort_retention_proxy"],
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in views
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------- the whole run


class RunInterrupted(RuntimeError):
    """Raised by :func:`run_reports` when asked to stop after a number of steps (for drills)."""


@dataclass(frozen=True)
class RunResult:
    run_id: str
    manifest: list[tuple[str, int]]


def _runs_root(spark: SparkSession, base_dir: str) -> str:
    return f"{work_root(spark)}/orderlens/{dataset_namespace(base_dir)}"


def run_reports(
    spark: SparkSession,
    base_dir: str,
    stop_after: int | None = None,
    output_root: str | None = None,
    raw: RawTables | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> RunResult:
    """Raw tables to stored base tables, constraint findings, issue log and four CSV reports.

    Everything is written under a fresh run folder and published by one commit at the end, so a
    run stopped at any point (``stop_after`` simulates that, for restart drills) leaves nothing
    that readers see. Constraint findings are stored with the run and reported, never fatal.

    Runs go under ``output_root`` when given, else under the shared work folder. ``raw`` replaces
    the Parquet tables of ``base_dir`` as input, for example tables read from CSV files.
    """
    run_id = new_version()
    root = output_root.rstrip("/") if output_root else _runs_root(spark, base_dir)
    run = TableStore(spark, f"{root}/runs/{run_id}")
    steps = 0

    def step() -> None:
        nonlocal steps
        steps += 1
        if stop_after is not None and steps >= stop_after:
            raise RunInterrupted(f"stopped after {steps} steps")

    raw = raw if raw is not None else RawTables.read(spark, base_dir)
    for name, df in _base_frames(BaseTables.from_raw(raw)).items():
        run.write(f"base/{name}", df)
        step()
    stored = BaseTables(
        customers=run.read("base/customers"),
        orders=run.read("base/orders"),
        items=run.read("base/order_items"),
        returns=run.read("base/returns"),
    )
    findings = {
        "check_primary_key": constraints.check_primary_key(raw),
        "check_not_null": constraints.check_not_null(raw),
        "check_allowed_values": constraints.check_allowed_values(raw.order_headers),
        "check_foreign_key": constraints.check_foreign_key(raw),
    }
    finding_counts = {}
    for name, df in findings.items():
        run.write(f"constraints/{name}", df)
        finding_counts[name] = run.read(f"constraints/{name}").count()
        step()
    reports = report_frames(stored, period, run)
    run.write("issue_log", reports["dq_issues"])
    reports["dq_issues"] = run.read("issue_log")
    step()
    manifest = []
    for name, df in reports.items():
        run.write(f"reports/{name}", df, fmt="csv", header="true")
        manifest.append((name, run.read(f"reports/{name}", fmt="csv", schema=df.schema, header="true").count()))
        step()
    TableStore(spark, root).publish(
        "runs", run_id, {"reports": dict(manifest), "constraint_findings": finding_counts}
    )
    return RunResult(run_id, manifest)


def current_run(spark: SparkSession, base_dir: str, output_root: str | None = None) -> dict | None:
    """The commit record of the latest complete run, or None."""
    root = output_root.rstrip("/") if output_root else _runs_root(spark, base_dir)
    return TableStore(spark, root).latest_commit("runs")


def read_run_report(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType, output_root: str | None = None
) -> DataFrame:
    record = current_run(spark, base_dir, output_root)
    if record is None:
        raise FileNotFoundError("no complete report run")
    root = output_root.rstrip("/") if output_root else _runs_root(spark, base_dir)
    run = TableStore(spark, f"{root}/runs/{record['version']}")
    return run.read(f"reports/{name}", fmt="csv", schema=schema, header="true")


def run_reports_from_csv(spark: SparkSession, csv_folder: str, output_root: str, period: ReportPeriod = DEFAULT_PERIOD) -> RunResult:
    """The whole job from a folder of four CSV files to ``output_root``.

    Malformed CSV rows are stored with the run (``rejected_csv_rows``) instead of being loaded.
    """
    raw, rejects = read_csv_folder(spark, csv_folder)
    result = run_reports(spark, csv_folder, output_root=output_root, raw=raw, period=period)
    TableStore(spark, f"{output_root.rstrip('/')}/runs/{result.run_id}").write("rejected_csv_rows", rejects)
    return result


def full_report_run(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Run the whole job and return its manifest: rows written per report."""
    return spark.createDataFrame(run_reports(spark, base_dir, period=period).manifest, MANIFEST)


def report_run_restart(spark: SparkSession, base_dir: str, stop_after: int = 6) -> DataFrame:
    """Restart drill: a run stopped after ``stop_after`` steps, then a clean rerun.

    The stopped attempt never publishes, so the current run afterwards is exactly the rerun.
    """
    try:
        run_reports(spark, base_dir, stop_after=stop_after)
    except RunInterrupted:
        pass
    return spark.createDataFrame(run_reports(spark, base_dir).manifest, MANIFEST)


# ---------------------------------------------------------------- other periods

BACKFILL_PERIODS = (
    ReportPeriod(dt.date(2023, 1, 1), dt.date(2024, 1, 1)),
    ReportPeriod(dt.date(2024, 1, 1), dt.date(2025, 1, 1)),
    ReportPeriod(dt.date(2025, 1, 1), dt.date(2025, 7, 1)),
)
PERIOD_REPORTS = "period_start date, period_end date, report_name string, rows_written long, total_net double"


def period_store(spark: SparkSession, base_dir: str, period: ReportPeriod) -> TableStore:
    """Where the reports of one period are kept, apart from those of all others."""
    return TableStore.for_dataset(spark, base_dir, f"periods/{period.start}_{period.end}")


def report_backfill_by_period(
    spark: SparkSession, base_dir: str, periods: Sequence[ReportPeriod] = BACKFILL_PERIODS
) -> DataFrame:
    """Stores the four revenue and cohort reports for each of ``periods`` and sums up what was stored.

    Order lines are valued in one pass for all periods, which may overlap. A period that was stored before is
    replaced once its new reports are complete; periods that aren't asked for are left alone.
    """
    base = BaseTables.from_raw(RawTables.read(spark, base_dir))
    date = F.col("order_date")
    numbers = F.array_compact(F.array(*(F.when(period.contains(date), i) for i, period in enumerate(periods))))
    sold = base.orders.where(F.col("status") == "paid").select("order_id", "customer_id", "order_date", F.explode(numbers).alias("period"))
    work = TableStore.for_dataset(spark, base_dir, f"period-months/{new_version()}")
    lines = revenue.value_merged_lines(sold, base.items, base.returns).withColumn("year_month", year_month(date))
    work.write("customer_months", revenue.revenue_totals(lines, "period", "customer_id", "year_month"), partition_by="period")
    work.write("active_months", sold.select("period", "customer_id", year_month(date).alias("year_month")).distinct(), partition_by="period")

    summary = []
    for period in dict.fromkeys(periods):
        months, active = (work.read(name).where(F.col("period") == periods.index(period)).drop("period") for name in ("customer_months", "active_months"))
        store, version = period_store(spark, base_dir, period), new_version()
        reports = TableStore(spark, store.version_path("reports", version))
        for name, report in revenue_reports(months, active).items():
            reports.write(name, report)
            net = next((c for c in ("net_revenue", "cohort_net_revenue") if c in report.columns), None)
            total = F.coalesce(F.sum(F.col(net).cast("decimal(38,2)")), F.lit(0)).cast("double") if net else F.lit(None).cast("double")
            rows, total_net = reports.read(name, schema=report.schema).agg(F.count("*"), total).first()
            summary.append((period.start, period.end, name, rows, total_net))
        store.publish("reports", version)
    return spark.createDataFrame(summary, PERIOD_REPORTS)


def read_period_report(spark: SparkSession, base_dir: str, period: ReportPeriod, name: str) -> DataFrame:
    """One stored report of one period, as last completed."""
    store = period_store(spark, base_dir, period)
    return TableStore(spark, store.version_path("reports", store.current_version("reports"))).read(name)
