"""Reading the order tables from CSV files, as upstream systems often deliver them.

One folder holds four files with a header line: ``customers.csv`` (customer_id, signup_date),
``orders.csv`` (order_id, customer_id, order_date, status), ``order_items.csv`` (order_id,
product_id, qty, unit_price) and ``returns.csv`` (order_id, product_id, returned_qty). Fields bind
by position to the declared schema and the header is skipped. An empty field is NULL, quoted
(``""``) or not: Spark's CSV reader does not tell the two apart. A row with
a malformed number or date is not loaded: it is set aside with its raw text, through Spark's
``PERMISSIVE`` mode and a corrupt-record column, so one bad line never stops a load.

CSV files carry no arrival time, so ``loaded_at`` is NULL in the tables read here; the base
tables then settle repeated order ids by customer id, order date and status alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import RAW_SCHEMAS
from orderlens.sources.raw import RawTables

# File name of each raw table in a CSV drop folder.
CSV_FILES = {
    "shoppers": "customers.csv",
    "order_headers": "orders.csv",
    "order_lines": "order_items.csv",
    "return_lines": "returns.csv",
}
CORRUPT = "_corrupt_record"
REJECTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("raw_line", T.StringType()),
        T.StructField("parsed_fields", T.StringType()),
    ]
)


def csv_schema(name: str) -> T.StructType:
    """The columns a CSV file of raw table ``name`` holds, in file order (no arrival time)."""
    return T.StructType([f for f in RAW_SCHEMAS[name].fields if f.name != "loaded_at"])


def read_csv_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows of one CSV file with the declared columns plus ``_corrupt_record`` (raw text of a
    malformed row, NULL otherwise)."""
    schema = T.StructType(csv_schema(name).fields + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_folder(spark: SparkSession, folder: str) -> tuple[RawTables, DataFrame]:
    """The raw tables from a CSV drop folder, and the rejected rows of all four files."""
    tables, rejects = {}, []
    for name, file_name in CSV_FILES.items():
        rows = read_csv_file(spark, f"{folder.rstrip('/')}/{file_name}", name)
        # Spark refuses a query on raw CSV that reads only the corrupt-record column, which column
        # pruning would produce for a plain count. Both filters therefore also read the fields
        # (the JSON text of a struct is never NULL), whatever a caller selects later.
        parsed = F.to_json(F.struct(*csv_schema(name).fieldNames()))
        good = rows.where(F.col(CORRUPT).isNull() & parsed.isNotNull()).select(*csv_schema(name).fieldNames())
        if "loaded_at" in RAW_SCHEMAS[name].fieldNames():
            good = good.withColumn("loaded_at", F.lit(None).cast("timestamp"))
        tables[name] = good.select(*RAW_SCHEMAS[name].fieldNames())
        # The fields that did parse come along as JSON, for triage.
        rejects.append(
            rows.where(F.col(CORRUPT).isNotNull() & parsed.isNotNull()).select(
                F.lit(name).alias("table_name"), F.col(CORRUPT).alias("raw_line"), parsed.alias("parsed_fields")
            )
        )
    return RawTables(**tables), reduce(DataFrame.unionByName, rejects)


def write_csv_folder(raw: RawTables, folder: str) -> None:
    """Write the raw tables as a CSV drop folder (one folder of part files per table name).

    Every value is quoted and kept as it is, spaces and tabs included, so text reads back exactly,
    except empty text, which reads back as NULL.
    """
    for name, file_name in CSV_FILES.items():
        df = getattr(raw, name).select(*csv_schema(name).fieldNames())
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("quoteAll", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder.rstrip('/')}/{file_name}")
        )
