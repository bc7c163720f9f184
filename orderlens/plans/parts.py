"""Stored tables cut into parts, so that a batch of changes reads and rewrites only the parts it touches.

Each part is versioned on its own. One small record says which version holds each part of each table, so
several tables change together when a new record is published, and a stopped batch changes nothing. The
record grows with the number of parts, not with the number of batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans.storage import TableStore, new_version

ORDERS_PER_RANGE = 10_000_000  # some hundred megabytes of order lines
FILES_PER_PART = 16  # with more on average, additions bring the files of their parts together again


def order_range(orders_per_range: int = ORDERS_PER_RANGE) -> Column:
    """The part of an order: a range of order ids."""
    return F.coalesce(F.call_function("div", F.col("order_id"), F.lit(orders_per_range)), F.lit(0).cast("long"))


class PartedTables:
    """Tables under one store, each given as its schema and the expression that names a row's part."""

    RECORD = "parts"

    def __init__(self, store: TableStore, tables: dict[str, tuple[T.StructType, Column]]):
        self.store = store
        self.tables = tables

    def versions(self) -> dict[str, dict[str, str]]:
        """Per table, the version that holds each part."""
        record = self.store.latest_commit(self.RECORD) or {}
        return {name: dict(record.get(name, {})) for name in self.tables}

    def applied(self, batch_id: str) -> bool:
        """Whether a batch was published under this id. Looks at file names only."""
        return any(version.endswith(_mark(batch_id)) for version in self.store.committed_versions(self.RECORD))

    def publish(self, versions: dict[str, dict[str, str]], batch_id: str = "") -> None:
        self.store.publish(self.RECORD, f"{new_version()}-{_mark(batch_id)}", versions)

    def parts_of(self, name: str, rows: DataFrame) -> set[str]:
        """The parts of table ``name`` that hold rows such as these."""
        return {str(row[0]) for row in rows.select(self.tables[name][1]).distinct().collect()}

    def read(self, name: str, versions: dict[str, dict[str, str]], parts: Iterable[str] | None = None) -> DataFrame:
        """Table ``name``, or only its given parts."""
        held = versions[name]
        wanted = sorted(held if parts is None else held.keys() & set(parts))
        reader = self.store.spark.read.schema(self.tables[name][0])
        if not wanted:
            return self.store.spark.createDataFrame([], self.tables[name][0])
        return reader.parquet(*(f"{self.store.version_path(name, held[part])}/part={part}" for part in wanted))

    def add(self, name: str, versions: dict[str, dict[str, str]], rows: DataFrame) -> None:
        """Writes the parts that ``rows`` belong to anew, with ``rows`` added, and notes the new version in ``versions``.

        Stored rows lie together by part already, so only the added ones are shuffled, until parts have many files.
        """
        schema, part = self.tables[name]
        parts = self.parts_of(name, rows)
        stored, added = self.read(name, versions, parts), rows.select(*schema.fieldNames())
        if len(stored.inputFiles()) > FILES_PER_PART * len(parts):
            return self.rewrite(name, versions, stored.unionByName(added), parts)
        named = [df.withColumn("part", part.cast("string")) for df in (stored, added)]
        self._replace(name, versions, named[0].unionByName(named[1].hint("rebalance", F.col("part"))), parts)

    def rewrite(self, name: str, versions: dict[str, dict[str, str]], rows: DataFrame, parts: Iterable[str]) -> None:
        """Writes ``rows``, all that ``parts`` of the table now hold, and notes the new version in ``versions``."""
        schema, part = self.tables[name]
        named = rows.select(*schema.fieldNames(), part.cast("string").alias("part"))
        # Rebalancing keeps files few and even, whether a part is large or small.
        self._replace(name, versions, named.hint("rebalance", F.col("part")), set(parts))

    def _replace(self, name: str, versions: dict[str, dict[str, str]], named: DataFrame, parts: set[str]) -> None:
        if not parts:
            return
        schema, _ = self.tables[name]
        version = self.store.stage(name, named, partition_by="part")
        written = self.store.read_version(name, version, T.StructType([*schema, T.StructField("part", T.StringType())]))
        filled = {row[0] for row in written.select("part").distinct().collect()}
        kept = {p: v for p, v in versions[name].items() if p not in parts}
        versions[name] = kept | {p: version for p in filled}


def _mark(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()[:32]
