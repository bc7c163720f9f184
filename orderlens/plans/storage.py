"""Stored tables with atomic replacement.

A job's output tables live under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session). Each write goes to a fresh version folder; only after Spark has finished
writing it is a small commit marker published, and readers always read the newest committed
version. So:

* a rerun replaces a table for every reader, without deleting the old files first;
* a run stopped part-way leaves at most an uncommitted version folder that nobody reads;
* nothing here ever deletes files (old versions can be expired by the platform's retention).

Commit markers are tiny files written and listed with the Hadoop FileSystem API, which is atomic
for a single small file on HDFS and object stores alike.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a local-mode
    session without one gets a fresh private folder, as in tests; a cluster session without it is an
    error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder for stored tables and checkpoints.")
    key = id(sc)
    if key not in _FALLBACK_ROOTS:
        folder = tempfile.mkdtemp(prefix="orderlens-")
        sc.setCheckpointDir(folder)
        _FALLBACK_ROOTS[key] = folder
    return _FALLBACK_ROOTS[key]


def dataset_namespace(base_dir: str) -> str:
    """A stable folder name for the outputs derived from one input folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under ``root``: ``<root>/<table>/v=<version>`` plus commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def for_dataset(cls, spark: SparkSession, base_dir: str, area: str = "tables") -> "TableStore":
        return cls(spark, f"{work_root(spark)}/orderlens/{dataset_namespace(base_dir)}/{area}")

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.table_dir(name)}/v={version}"

    def _commit_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/_commits"

    def publish(self, name: str, version: str, info: dict | None = None) -> None:
        """Make ``version`` the current contents of ``name`` (one small file, written once)."""
        record = {"version": version, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        record.update(info or {})
        path, fs = self._fs(f"{self._commit_dir(name)}/{version}.json")
        out = fs.create(path, False)
        try:
            out.write(bytearray(json.dumps(record).encode()))
        finally:
            out.close()

    def committed_versions(self, name: str) -> list[str]:
        """Published versions of ``name``, oldest first, from the marker file names alone."""
        path, fs = self._fs(self._commit_dir(name))
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(n[: -len(".json")] for n in names if n.endswith(".json"))

    def commit_record(self, name: str, version: str) -> dict:
        path, fs = self._fs(f"{self._commit_dir(name)}/{version}.json")
        stream = fs.open(path)
        try:
            jvm = self.spark.sparkContext._jvm
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def commits(self, name: str) -> list[dict]:
        """Every commit record of ``name``, oldest first (reads one small file per commit)."""
        return [self.commit_record(name, v) for v in self.committed_versions(name)]

    def latest_commit(self, name: str) -> dict | None:
        """The newest commit record of ``name``, reading only that one file."""
        versions = self.committed_versions(name)
        return self.commit_record(name, versions[-1]) if versions else None

    def current_version(self, name: str) -> str | None:
        versions = self.committed_versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def stage(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: str | None = None,
        version: str | None = None,
        **options,
    ) -> str:
        """Write ``df`` as a new, not yet published version of ``name``; returns the version.

        ``version`` names the version (it must sort after earlier ones and be new); by default it
        is a fresh time-ordered name.
        """
        version = version or new_version()
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(self.version_path(name, version))
        return version

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", info: dict | None = None, **options) -> str:
        """Write ``df`` as a new version of ``name`` and publish it; returns the version."""
        version = self.stage(name, df, fmt, **options)
        self.publish(name, version, info)
        return version

    def read_version(self, name: str, version: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(name, version))

    def read(self, name: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load(self.version_path(name, version))
