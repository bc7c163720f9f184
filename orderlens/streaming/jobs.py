"""Streaming jobs over the order feed, each run to completion with ``Trigger.AvailableNow``.

A job reads its feed folder as a stream, keeps progress (source offsets and operator state) in a
checkpoint under the shared work folder, and writes to a replay-safe output. Run again with the
same ``root`` it resumes where it stopped and processes only files that arrived since; the
registered entry points use a fresh ``root`` each time, so they report on the whole feed.

Outputs:

* stateless results go to Spark's Parquet file sink, which records the files of every committed
  micro-batch and so is exactly-once on its own;
* update-mode aggregations go through ``foreachBatch`` into a :class:`MicroBatchLog`, read back as
  the newest row per key;
* the revenue report is merged batch by batch into the stored customer-month report.

Stateful operators hold one row per key (hour, day, order, order-product pair); on a cluster use
the RocksDB state store (see :mod:`orderlens.session`) so that state lives off the JVM heap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod
from orderlens.operators.quality import return_exceeds_sold_issues
from orderlens.plans.incremental import CustomerMonthRevenue
from orderlens.plans.storage import TableStore, dataset_namespace, new_version, work_root
from orderlens.schemas import KEY, RAW_SCHEMAS
from orderlens.sources.csv_lines import classify_csv_lines, good_order_lines, rejected_order_lines
from orderlens.streaming import monitors
from orderlens.streaming.feeds import feed_stream
from orderlens.streaming.sinks import MicroBatchLog


@dataclass(frozen=True)
class FeedSource:
    """Where one raw table's files arrive: a folder and the glob of that table's files."""

    folder: str
    file_glob: str


def snapshot_sources(base_dir: str, names=RAW_SCHEMAS.keys()) -> dict[str, FeedSource]:
    """The tables of one folder (``<name>.parquet``, files or folders, side by side) as feeds."""
    return {name: FeedSource(base_dir, f"{name}.parquet") for name in names}


def drop_folder_sources(root: str, names=RAW_SCHEMAS.keys()) -> dict[str, FeedSource]:
    """One folder per table (``<root>/<name>/``), each receiving Parquet drop files."""
    return {name: FeedSource(f"{root.rstrip('/')}/{name}", "*.parquet") for name in names}


def _stream(spark: SparkSession, sources: dict[str, FeedSource], name: str, max_files: int | None) -> DataFrame:
    src = sources[name]
    return feed_stream(spark, src.folder, name, src.file_glob, max_files)


def _run_root(spark: SparkSession, base_dir: str, job: str) -> str:
    return f"{work_root(spark)}/orderlens/{dataset_namespace(base_dir)}/streams/{job}/{new_version()}"


def run_to_end(writer, checkpoint: str) -> None:
    """Start a query with ``Trigger.AvailableNow`` and wait until it has read all available input."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class UpdatedAggregate:
    """A streaming aggregation kept current in a stored table, one row per key."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType):
        self.keys = keys
        self.log = MicroBatchLog(TableStore(spark, root), "updates", schema)
        self.checkpoint = f"{root}/_checkpoint"

    def run(self, aggregated: DataFrame) -> None:
        writer = aggregated.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: self.log.append(batch_id, df)
        )
        run_to_end(writer, self.checkpoint)

    def read(self) -> DataFrame:
        return self.log.latest(self.keys)


def _schema_of(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])


def _aggregate_job(spark: SparkSession, base_dir: str, job: str, aggregated: DataFrame, keys: list[str]) -> DataFrame:
    table = UpdatedAggregate(spark, _run_root(spark, base_dir, job), keys, _schema_of(aggregated))
    table.run(aggregated)
    return table.read()


def order_arrival_hourly_counts(
    spark: SparkSession, base_dir: str, max_files: int | None = None, sources: dict[str, FeedSource] | None = None
) -> DataFrame:
    """Running counts of arriving order rows per UTC hour: all, paid and invalid rows."""
    headers = _stream(spark, sources or snapshot_sources(base_dir), "order_headers", max_files)
    counts = _aggregate_job(
        spark, base_dir, "hourly_arrivals", monitors.hourly_arrival_counts(headers), ["window_start"]
    )
    return counts.select("window_start", "window_end", "rows", "paid_rows", "invalid_rows").orderBy("window_start")


def order_arrival_lag_by_day(
    spark: SparkSession, base_dir: str, max_files: int | None = None, sources: dict[str, FeedSource] | None = None
) -> DataFrame:
    """Per UTC arrival day: dated order rows, the largest lag behind the order date, late rows."""
    headers = _stream(spark, sources or snapshot_sources(base_dir), "order_headers", max_files)
    lags = _aggregate_job(spark, base_dir, "arrival_lag", monitors.arrival_lag_by_day(headers), ["load_date"])
    return lags.select("load_date", "rows", "max_lag_days", "late_rows").orderBy("load_date")


def streaming_item_issue_counts(
    spark: SparkSession, base_dir: str, max_files: int | None = None, sources: dict[str, FeedSource] | None = None
) -> DataFrame:
    """Running counts of row-level order-item defects per UTC arrival day and issue type."""
    lines = _stream(spark, sources or snapshot_sources(base_dir), "order_lines", max_files)
    counts = _aggregate_job(
        spark, base_dir, "item_issues", monitors.item_issue_counts_by_day(lines), ["load_date", "issue_type"]
    )
    return counts.select("load_date", "issue_type", "cnt").orderBy("load_date", "issue_type")


def streaming_return_exceeds_sold(
    spark: SparkSession, base_dir: str, max_files: int | None = None, sources: dict[str, FeedSource] | None = None
) -> DataFrame:
    """Return-above-sale findings from running per-pair totals of the line and return feeds.

    A pair's finding can appear and disappear as sales and returns arrive; the result is the
    findings of the newest totals.
    """
    sources = sources or snapshot_sources(base_dir)
    totals = monitors.sale_and_return_totals(
        _stream(spark, sources, "order_lines", max_files), _stream(spark, sources, "return_lines", max_files)
    )
    latest = _aggregate_job(spark, base_dir, "return_exceeds_sold", totals, KEY)
    return return_exceeds_sold_issues(latest)


def _file_sink_job(spark: SparkSession, base_dir: str, job: str, stream: DataFrame) -> DataFrame:
    root = _run_root(spark, base_dir, job)
    out = f"{root}/output"
    run_to_end(stream.writeStream.format("parquet").option("path", out).outputMode("append"), f"{root}/_checkpoint")
    # Reading the sink folder goes through its commit log, so only committed micro-batches count.
    return spark.read.schema(stream.schema).parquet(out)


def late_order_arrivals(
    spark: SparkSession, base_dir: str, max_files: int | None = None, sources: dict[str, FeedSource] | None = None
) -> DataFrame:
    """Order rows that arrived more than two days after their order date, as the feed is read."""
    headers = _stream(spark, sources or snapshot_sources(base_dir), "order_headers", max_files)
    late = _file_sink_job(spark, base_dir, "late_arrivals", monitors.late_order_arrivals(headers))
    return late.select("order_id", "order_date", "loaded_at", "days_late")


def streaming_order_first_arrival(
    spark: SparkSession, base_dir: str, max_files: int | None = None, sources: dict[str, FeedSource] | None = None
) -> DataFrame:
    """The stored orders table built while order rows stream in: each order id is appended once, and
    again only if a file read later holds an earlier arrival of it, which then counts."""
    headers = _stream(spark, sources or snapshot_sources(base_dir), "order_headers", max_files)
    first = _aggregate_job(spark, base_dir, "first_arrival", monitors.first_arrivals(headers), ["order_id"])
    return first.select("order_id", "customer_id", "order_date", "status").orderBy("order_id")


class CsvIngest:
    """Order-line CSV text parsed as it arrives into a typed table and a quarantine.

    Lines are de-duplicated on (source file, line number) in the state store before parsing, so a
    replayed file or line adds nothing; the file source itself takes each physical file once.
    """

    def __init__(self, spark: SparkSession, root: str):
        store = TableStore(spark, root)
        self.typed = MicroBatchLog(store, "order_lines", _GOOD_SCHEMA)
        self.quarantine = MicroBatchLog(store, "quarantine", _REJECT_SCHEMA)
        self.checkpoint = f"{root}/_checkpoint"

    def _batch(self, df: DataFrame, batch_id: int) -> None:
        classified = classify_csv_lines(df).persist()
        try:
            self.typed.append(batch_id, good_order_lines(classified))
            self.quarantine.append(batch_id, rejected_order_lines(classified))
        finally:
            classified.unpersist()

    def run(self, source: FeedSource, max_files: int | None = None) -> None:
        spark = self.typed.store.spark
        lines = feed_stream(spark, source.folder, "order_line_csv", source.file_glob, max_files)
        deduped = lines.dropDuplicates(["source_file", "line_no"])
        run_to_end(deduped.writeStream.foreachBatch(self._batch), self.checkpoint)

    def good_lines(self) -> DataFrame:
        return self.typed.read().drop("batch_id")

    def rejected_lines(self) -> DataFrame:
        return self.quarantine.read().drop("batch_id")


_GOOD_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
    ]
)
_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def streaming_csv_ingest(
    spark: SparkSession, base_dir: str, max_files: int | None = None, sources: dict[str, FeedSource] | None = None
) -> DataFrame:
    """Typed order lines parsed from the CSV text feed as it arrives, each line once."""
    ingest = CsvIngest(spark, _run_root(spark, base_dir, "csv_ingest"))
    ingest.run((sources or snapshot_sources(base_dir))["order_line_csv"], max_files)
    return ingest.good_lines().orderBy("source_file", "line_no")


class StreamStopped(RuntimeError):
    """Raised inside a micro-batch to stop a streaming run part-way, as a failure would."""


class StreamingRevenue:
    """The customer-month revenue report maintained from the three revenue feeds as they arrive.

    Every micro-batch is merged into the stored report with its Spark batch id as the merge id.
    If a run stops after a merge but before Spark commits the micro-batch, the restarted query
    replays that batch and the merge ignores it; if it stops before the merge, the replay applies
    it. Either way each arriving row counts exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD):
        self.spark = spark
        self.report = CustomerMonthRevenue(spark, f"{root}/report", period)
        self.checkpoint = f"{root}/_checkpoint"

    def run(
        self,
        sources: dict[str, FeedSource],
        max_files: int | None = None,
        stop_after: int | None = None,
        stop_before_merge: bool = False,
    ) -> bool:
        """Process the available input; True when done, False when stopped by ``stop_after``.

        ``stop_after`` stops the run at its n-th micro-batch (counting from 1): before merging it
        when ``stop_before_merge``, else right after merging it.
        """
        seen = {"batches": 0}

        def merge(df: DataFrame, batch_id: int) -> None:
            seen["batches"] += 1
            stopping = stop_after is not None and seen["batches"] >= stop_after
            if stopping and stop_before_merge:
                raise StreamStopped(f"stopped before merging micro-batch {batch_id}")
            rows = df.persist()
            try:
                feeds = monitors.split_revenue_feed(rows, RAW_SCHEMAS)
                self.report.apply(
                    f"micro-batch:{batch_id}", feeds["order_headers"], feeds["order_lines"], feeds["return_lines"]
                )
            finally:
                rows.unpersist()
            if stopping:
                raise StreamStopped(f"stopped after merging micro-batch {batch_id}")

        feed = monitors.revenue_feed(*[_stream(self.spark, sources, name, max_files) for name in monitors.FEEDS])
        try:
            run_to_end(feed.writeStream.foreachBatch(merge), self.checkpoint)
        except Exception as error:
            if stop_after is not None and "StreamStopped" in str(error):
                return False
            raise
        return True

    def read(self) -> DataFrame:
        return self.report.report()


def streaming_revenue_monthly(
    spark: SparkSession, base_dir: str, max_files: int | None = None, sources: dict[str, FeedSource] | None = None
) -> DataFrame:
    """Revenue per customer and month, maintained while orders, lines and returns stream in."""
    job = StreamingRevenue(spark, _run_root(spark, base_dir, "revenue"))
    job.run(sources or snapshot_sources(base_dir, monitors.FEEDS), max_files)
    return job.read()


def streaming_restart_from_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming revenue job stopped twice and resumed from its checkpoint each time.

    The first run stops before merging its first micro-batch, the second right after merging it
    (before Spark records the batch as done); the third run finishes. The report must equal an
    uninterrupted run. Empty feeds give no micro-batch to stop at, and an empty report.
    """
    job = StreamingRevenue(spark, _run_root(spark, base_dir, "revenue_restart"))
    sources = snapshot_sources(base_dir, monitors.FEEDS)
    stopped = not job.run(sources, stop_after=1, stop_before_merge=True)
    if stopped and (job.run(sources, stop_after=1) or not job.run(sources)):
        raise RuntimeError("the streaming revenue job did not stop and resume as planned")
    return job.read()
