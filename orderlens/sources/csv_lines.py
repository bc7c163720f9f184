"""Parsing raw order-line CSV text into typed order lines, with a quarantine for bad lines.

Input: one row per physical line of a dropped file (``source_file``, ``line_no``, ``line``). The
rules, applied per line with Spark string and array functions (no Python per row):

1. Drop one trailing CR.
2. Skip blank lines (empty, or only spaces and tabs).
3. Skip header lines: with a leading byte-order mark removed and spaces and tabs trimmed around
   each field, the text equals ``order_id,product_id,qty,unit_price`` ignoring case.
4. Split other lines on commas; a field wholly enclosed in double quotes loses them; then spaces
   and tabs around it are trimmed.
5. A line is good when it has exactly 4 fields and: order and product ids are ASCII digits within
   64-bit range; qty is empty (NULL) or ASCII digits with an optional leading minus, within 64-bit
   range; unit_price is empty (NULL) or ASCII digits with an optional leading minus and optionally
   a point plus one or two digits, fitting DECIMAL(18,2).

Every other line is rejected with the first rule it breaks: ``field_count``, ``bad_order_id``,
``bad_product_id``, ``bad_qty``, ``bad_unit_price``. Good, skipped and rejected lines account for
every input line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import MONEY

HEADER = "order_id,product_id,qty,unit_price"
BOM = "﻿"
_BLANKS = " \t"


def _trim_blanks(col: Column) -> Column:
    return F.btrim(col, F.lit(_BLANKS))


def _unquote(field: Column) -> Column:
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(enclosed, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def _without_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _is_header(text: Column) -> Column:
    no_bom = F.when(text.startswith(BOM), text.substr(F.lit(2), F.length(text))).otherwise(text)
    trimmed = F.array_join(F.transform(F.split(no_bom, ",", -1), _trim_blanks), ",")
    return F.lower(trimmed) == HEADER


# Patterns end in ``\\z`` (end of input): Java's ``$`` would also accept a trailing line terminator.
def _digits(field: Column) -> Column:
    return field.rlike("^[0-9]+\\z")


def classify_csv_lines(raw: DataFrame) -> DataFrame:
    """Each input line with ``kind`` (good, skip, reject), ``reason`` and the typed values."""
    text = _without_cr(F.col("line"))
    fields = F.transform(F.split(F.col("_text"), ",", -1), lambda f: _trim_blanks(_unquote(f)))
    staged = raw.withColumn("_text", text).withColumn("_f", fields)
    f = [F.get(F.col("_f"), i) for i in range(4)]
    order_id = F.when(_digits(f[0]), f[0].try_cast("long"))
    product_id = F.when(_digits(f[1]), f[1].try_cast("long"))
    qty = F.when(f[2].rlike("^-?[0-9]+\\z"), f[2].try_cast("long"))
    price = F.when(f[3].rlike("^-?[0-9]+([.][0-9]{1,2})?\\z"), f[3].try_cast(MONEY))
    reason = (
        F.when(F.size("_f") != 4, F.lit("field_count"))
        .when(order_id.isNull(), F.lit("bad_order_id"))
        .when(product_id.isNull(), F.lit("bad_product_id"))
        .when((f[2] != "") & qty.isNull(), F.lit("bad_qty"))
        .when((f[3] != "") & price.isNull(), F.lit("bad_unit_price"))
    )
    skip = F.col("_text").rlike("^[ \t]*\\z") | _is_header(F.col("_text"))
    return staged.select(
        "source_file",
        "line_no",
        "line",
        F.when(skip, F.lit("skip")).when(reason.isNull(), F.lit("good")).otherwise(F.lit("reject")).alias("kind"),
        F.when(~skip, reason).alias("reason"),
        order_id.alias("order_id"),
        product_id.alias("product_id"),
        qty.alias("qty"),
        price.alias("unit_price"),
    )


def good_order_lines(classified: DataFrame) -> DataFrame:
    """Typed order lines of the good input lines, values as written; repeats kept."""
    return classified.where(F.col("kind") == "good").select(
        "source_file", "line_no", "order_id", "product_id", "qty", "unit_price"
    )


def rejected_order_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with their reason and their raw text (CR included)."""
    return classified.where(F.col("kind") == "reject").select("source_file", "line_no", "reason", "line")
