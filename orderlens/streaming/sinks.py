"""Replay-safe outputs for ``foreachBatch``.

After a failure Spark re-runs the last micro-batch that it had not yet committed, with the same
batch id and the same input. :class:`MicroBatchLog` therefore records each batch's output as a
versioned table folder plus a commit marker that names the batch id; a batch id that already has a
marker is skipped, so every micro-batch lands exactly once however often it is replayed. Nothing is
overwritten or deleted: a write cut off by a failure leaves an unpublished folder that no reader
sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans.storage import TableStore, new_version

BATCH_ID = "batch_id"


class MicroBatchLog:
    """One output table of a streaming query, one published version per micro-batch."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType):
        self.store = store
        self.name = name
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        """Batch id to version, from the marker names alone (a version starts with its batch id);
        the first marker of a batch id is the one that counts."""
        found: dict[int, str] = {}
        for version in self.store.committed_versions(self.name):
            found.setdefault(int(version.split("-", 1)[0][1:]), version)
        return found

    def has(self, batch_id: int) -> bool:
        return batch_id in self._committed()

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Record ``df`` as the output of ``batch_id``; False when that batch was recorded before."""
        if self.has(batch_id):
            return False
        rows = df.select(*self.schema.fieldNames()).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        version = self.store.stage(self.name, rows, version=f"b{batch_id:012d}-{new_version()}")
        self.store.publish(self.name, version, {BATCH_ID: batch_id})
        return True

    def read(self) -> DataFrame:
        """Every recorded row, with the ``batch_id`` that produced it."""
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH_ID, T.LongType())])
        paths = [self.store.version_path(self.name, v) for v in self._committed().values()]
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def latest(self, keys: list[str]) -> DataFrame:
        """For an update-mode aggregation: per key the row of the newest batch that emitted it."""
        values = [c for c in self.schema.fieldNames() if c not in keys]
        newest = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("v")
        return self.read().groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
