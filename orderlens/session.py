"""Spark settings the jobs are tuned for.

On a cluster the session normally comes from the platform; :func:`recommended_conf` lists the
settings worth applying there. :func:`local_session` builds a local session with them, for tests
and laptop runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        # Adaptive execution re-plans joins at run time (broadcast only when the measured side is
        # small), splits skewed partitions and coalesces small ones.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (one row per hour, day, order or order-product pair) lives in RocksDB
        # off the JVM heap, and each micro-batch commits only its changes.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(
    cores: int = 8, app_name: str = "orderlens", extra: dict[str, str] | None = None, memory: str = "8g"
) -> SparkSession:
    """A local session; in local mode all tasks share the driver's heap, sized by ``memory``."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = recommended_conf(cores)
    conf["spark.driver.memory"] = memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
