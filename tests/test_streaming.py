"""Streaming jobs: once every row is read, each equals its batch definition over the whole tables,
however the rows are split into files and micro-batches, and across stops and restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import loading_sql
from orderlens.plans.storage import new_version, work_root
from orderlens.sources.raw import read_table
from orderlens.streaming import jobs, monitor_sql, monitors
from orderlens.streaming.feeds import feed_stream
from orderlens.streaming.jobs import CsvIngest, StreamingRevenue, drop_folder_sources
from tests.support import assert_matches_sql, data_dir, duck_rows

SCALES = ("sf0.001", "odd")

CASES = [
    (jobs.order_arrival_hourly_counts, monitor_sql.HOURLY_ARRIVAL_COUNTS),
    (jobs.order_arrival_lag_by_day, monitor_sql.ARRIVAL_LAG_BY_DAY),
    (jobs.streaming_item_issue_counts, monitor_sql.ITEM_ISSUE_COUNTS_BY_DAY),
    (jobs.late_order_arrivals, monitor_sql.LATE_ORDER_ARRIVALS),
    (jobs.streaming_return_exceeds_sold, monitor_sql.STREAMING_RETURN_EXCEEDS_SOLD),
    (jobs.streaming_order_first_arrival, monitor_sql.FIRST_ARRIVAL_ORDERS),
    (jobs.streaming_csv_ingest, monitor_sql.STREAMING_CSV_INGEST),
    (jobs.streaming_revenue_monthly, monitor_sql.STREAMING_REVENUE_MONTHLY),
    (jobs.streaming_restart_from_checkpoint, monitor_sql.STREAMING_REVENUE_MONTHLY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_stream_result_matches_sql(spark, job, sql):
    for scale in SCALES:
        base = data_dir(scale)
        n = assert_matches_sql(job(spark, base), base, sql, f"{job.__name__} {scale}")
        assert n > 0, f"{job.__name__} {scale} is empty"


@pytest.fixture(scope="module")
def table_folders(spark):
    """A snapshot whose tables are folders of several files, and one whose tables have no rows."""
    roots = [tempfile.mkdtemp(prefix="orderlens-folders-") for _ in range(2)]
    for name in ("order_headers", "order_lines", "return_lines", "order_line_csv"):
        rows = read_table(spark, data_dir("sf0.001"), name)
        for root, part in zip(roots, (rows, rows.limit(0))):
            part.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return roots


@pytest.mark.parametrize("job,sql", [CASES[3], CASES[-1]], ids=["stateless", "stateful"])
def test_tables_stored_as_folders_are_read_whole(spark, table_folders, job, sql):
    assert assert_matches_sql(job(spark, table_folders[0]), data_dir("sf0.001"), sql, job.__name__) > 0


@pytest.mark.parametrize("job", [jobs.late_order_arrivals, jobs.streaming_restart_from_checkpoint])
def test_empty_feeds_give_an_empty_result(spark, tmp_path, table_folders, job):
    assert job(spark, table_folders[1]).count() == 0
    assert job(spark, str(tmp_path)).count() == 0  # no tables yet


def _drop_folders(spark, base: str, files: int) -> str:
    """Each raw table written as ``files`` Parquet drops in arrival order, one write per drop, so
    the file source meets them oldest first."""
    root = tempfile.mkdtemp(prefix="orderlens-drops-")
    for name in ("order_headers", "order_lines", "return_lines"):
        df = read_table(spark, base, name)
        edges = [r[0] for r in df.select(F.percentile_approx("loaded_at", [i / files for i in range(1, files)])).collect()][0]
        bounds = [None, *edges, None]
        for lo, hi in zip(bounds, bounds[1:]):
            part = df
            if lo is not None:
                part = part.where(F.col("loaded_at") >= F.lit(lo))
            if hi is not None:
                part = part.where(F.col("loaded_at") < F.lit(hi))
            part.coalesce(1).write.mode("append").parquet(os.path.join(root, name))
    return root


def test_multi_batch_feeds_match_sql(spark):
    base = data_dir("odd")
    sources = drop_folder_sources(_drop_folders(spark, base, 4))
    for job, sql in [
        (jobs.streaming_return_exceeds_sold, monitor_sql.STREAMING_RETURN_EXCEEDS_SOLD),
        (jobs.streaming_order_first_arrival, monitor_sql.FIRST_ARRIVAL_ORDERS),
        (jobs.order_arrival_hourly_counts, monitor_sql.HOURLY_ARRIVAL_COUNTS),
        (jobs.streaming_item_issue_counts, monitor_sql.ITEM_ISSUE_COUNTS_BY_DAY),
    ]:
        assert_matches_sql(job(spark, base, max_files=1, sources=sources), base, sql, f"{job.__name__} in batches")


def test_first_arrival_wins_in_any_file_order_and_repeats_add_no_row(spark):
    # Made-up arrivals: the later file holds earlier arrivals, a tie and a repeat of a row read before.
    def at(day, customer, status="paid", order=1):
        return order, customer, dt.date(2024, 1, 1), status, dt.datetime(2024, 1, day)

    drops = [
        [at(5, 7), at(2, 9, order=2), at(1, 1, "lost", order=2)],
        [at(3, 8), at(3, 6), at(2, 9, order=2)],
        [at(3, 6), at(9, 1), at(4, 4, order=3)],
    ]
    folder = tempfile.mkdtemp(prefix="orderlens-arrivals-")
    schema = "order_id long, customer_id long, order_date date, status string, loaded_at timestamp"
    headers = feed_stream(spark, folder, "order_headers", "*.parquet", 1)
    first = monitors.first_arrivals(headers)
    table = jobs.UpdatedAggregate(spark, f"{work_root(spark)}/test-arrivals/{new_version()}", ["order_id"], first.schema)
    for rows in drops:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        table.run(first)
    assert sorted((r.order_id, r.customer_id) for r in table.read().collect()) == [(1, 6), (2, 9), (3, 4)]
    appended = [(r.batch_id, r.order_id, r.customer_id) for r in table.log.read().collect()]
    assert sorted(appended) == [(0, 1, 7), (0, 2, 9), (1, 1, 6), (2, 3, 4)]


def test_revenue_stream_survives_stops_in_any_batch(spark):
    base = data_dir("odd")
    sources = drop_folder_sources(_drop_folders(spark, base, 4))
    job = StreamingRevenue(spark, f"{work_root(spark)}/test-stream-revenue/{new_version()}")
    # Stop right after merging the 2nd micro-batch, then before merging the next one, then finish.
    assert not job.run(sources, max_files=1, stop_after=2)
    assert not job.run(sources, max_files=1, stop_after=1, stop_before_merge=True)
    assert job.run(sources, max_files=1)
    applied = job.report.state()
    assert len(applied) == len(set(applied)) >= 4, applied
    assert_matches_sql(job.read(), base, monitor_sql.STREAMING_REVENUE_MONTHLY, "stopped and resumed")
    # A further run finds no new files and changes nothing.
    assert job.run(sources, max_files=1)
    assert job.report.state() == applied


def test_csv_ingest_takes_each_line_once_across_replays_and_restarts(spark):
    base = data_dir("odd")
    csv = read_table(spark, base, "order_line_csv")
    folder = tempfile.mkdtemp(prefix="orderlens-csv-drops-")
    files = [r.source_file for r in csv.select("source_file").distinct().orderBy("source_file").collect()]
    # Files arrive newest first, and the first file is dropped a second time at the end.
    for name in [*reversed(files), files[0]]:
        csv.where(F.col("source_file") == name).coalesce(1).write.mode("append").parquet(folder)
    ingest = CsvIngest(spark, f"{work_root(spark)}/test-csv-ingest/{new_version()}")
    source = jobs.FeedSource(folder, "*.parquet")
    half = max(1, (len(files) + 1) // 2)
    ingest.run(source, max_files=half)
    ingest.run(source, max_files=half)
    assert_matches_sql(ingest.good_lines(), base, loading_sql.ORDER_LINE_CSV_LOAD, "typed")
    assert_matches_sql(ingest.rejected_lines(), base, loading_sql.ORDER_LINE_CSV_REJECTS, "quarantine")


def test_late_arrivals_keep_repeats(spark):
    base = data_dir("odd")
    late = jobs.late_order_arrivals(spark, base)
    _, expected = duck_rows(base, monitor_sql.LATE_ORDER_ARRIVALS)
    assert late.count() == len(expected)
    assert late.where("days_late < 2").count() == 0
