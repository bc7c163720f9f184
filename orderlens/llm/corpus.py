"""Reading the text tables, and storing intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.plans.storage import work_root


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under the shared work folder; nothing there is ever reused or deleted."""
    return f"{work_root(spark)}/orderlens/llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet and read back: later steps restart from the files, not from ``df``.

    The declared schema is kept, so an empty result reads back as an empty table.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of one document row that holds for null and repeated ids.

    Rows equal in id and text share a key; every step that uses the key treats such rows alike.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))


def unused_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't have."""
    name = "_key"
    while name in df.columns:
        name = f"_{name}"
    return name


def packed(docs: DataFrame, added: list[str], *more: Column) -> DataFrame:
    """``_row``, all columns of ``docs`` but those named in ``added``, ``_text``, and ``more``."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    return docs.select(F.struct(*rest).alias("_row"), F.col("text").alias("_text"), *more)


def with_columns(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``_row`` followed by the columns of ``ddl``."""
    return StructType([df.schema["_row"], *StructType.fromDDL(ddl).fields])
