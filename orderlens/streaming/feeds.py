"""Reading the raw order feed as streams.

A feed folder receives Parquet files over time. Spark's file source lists the folder at every
trigger, remembers in its checkpoint which files it has taken, and hands each new file to exactly
one micro-batch. ``file_glob`` selects the files of one table: ``order_lines.parquet`` when the
tables of a snapshot sit side by side, ``*.parquet`` for a folder that holds one table's drops. What it
selects may also be folders, as Spark writes a table: all files in them are then read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import RAW_SCHEMAS


def feed_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files of raw table ``name`` arriving in ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces the name is a pattern, which may stand for a single file; a plain path must be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob or f'{name}.parquet'}}}")
