"""Order-line CSV parsing: reference SQL on the generated tables and a brute-force parser on
hand-made lines covering every rule."""

import decimal
import re

import pytest

from orderlens.plans import loading_sql
from orderlens.sources.csv_lines import classify_csv_lines, good_order_lines, rejected_order_lines
from orderlens.sources.raw import read_table
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

# Made-up CSV lines for the test, one per rule or odd case.
LINES = [
    "order_id,product_id,qty,unit_price",
    "﻿ORDER_ID , Product_Id,QTY,\tunit_price\r",
    "1,2,3,4.50",
    "1,2,3,4.50\r",
    "1,2,3,4.50\r\r",
    "",
    " \t ",
    "\r",
    '"7","8","9","10.25"',
    ' 7 ,\t8, 9 , 10.2 ',
    "5,6,,",
    "5,6,-2,-3",
    "5,6,2",
    "5,6,2,3,4",
    "３,6,2,3.00",
    "-5,6,2,3.00",
    "5x,6,2,3.00",
    "99999999999999999999,6,2,3.00",
    "9223372036854775807,6,2,3.00",
    "5,+6,2,3.00",
    "5,6,1e2,3.00",
    "5,6,two,3.00",
    "5,6,1.5,3.00",
    "5,6,2,$3.00",
    "5,6,2,3.005",
    "5,6,2,1,000",
    "5,6,2,12345678901234567.00",
    "5,6,2,1234567890123456.00",
    "5,6,2,.50",
    '"5,6,2,3.00"',
    "﻿5,6,2,3.00",
    "x" * 5000,
]


def reference_parse(line: str):
    """Straightforward Python version of the parsing rules, for comparison."""
    text = line[:-1] if line.endswith("\r") else line
    if re.fullmatch(r"[ \t]*", text):
        return "skip", None
    header = text[1:] if text.startswith("﻿") else text
    if ",".join(f.strip(" \t") for f in header.split(",")).lower() == "order_id,product_id,qty,unit_price":
        return "skip", None
    fields = []
    for f in text.split(","):
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1]
        fields.append(f.strip(" \t"))
    if len(fields) != 4:
        return "reject", "field_count"

    def as_long(s, signed):
        if not re.fullmatch(r"-?[0-9]+" if signed else r"[0-9]+", s):
            return None
        v = int(s)
        return v if -(2**63) <= v < 2**63 else None

    oid, pid = as_long(fields[0], False), as_long(fields[1], False)
    if oid is None:
        return "reject", "bad_order_id"
    if pid is None:
        return "reject", "bad_product_id"
    qty = None
    if fields[2] != "":
        qty = as_long(fields[2], True)
        if qty is None:
            return "reject", "bad_qty"
    price = None
    if fields[3] != "":
        ok = re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", fields[3])
        price = decimal.Decimal(fields[3]).quantize(decimal.Decimal("0.01")) if ok else None
        if price is None or abs(price) >= decimal.Decimal(10) ** 16:
            return "reject", "bad_unit_price"
    return "good", (oid, pid, qty, price)


def test_parser_matches_brute_force(spark):
    raw = spark.createDataFrame(
        [("drop.csv", i + 1, line) for i, line in enumerate(LINES)], "source_file string, line_no long, line string"
    )
    classified = classify_csv_lines(raw)
    expected_good, expected_bad = [], []
    for i, line in enumerate(LINES):
        kind, value = reference_parse(line)
        if kind == "good":
            expected_good.append(("drop.csv", i + 1, *value))
        elif kind == "reject":
            expected_bad.append(("drop.csv", i + 1, value, line))
    assert_rows_equal([tuple(r) for r in good_order_lines(classified).collect()], expected_good, "good")
    assert_rows_equal([tuple(r) for r in rejected_order_lines(classified).collect()], expected_bad, "rejects")
    kinds = {r.kind for r in classified.collect()}
    assert kinds == {"good", "skip", "reject"}
    assert classified.count() == len(LINES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_reference_sql(spark, scale):
    base = data_dir(scale)
    classified = classify_csv_lines(read_table(spark, base, "order_line_csv"))
    assert assert_matches_sql(good_order_lines(classified), base, loading_sql.ORDER_LINE_CSV_LOAD, "load") > 0
    assert assert_matches_sql(rejected_order_lines(classified), base, loading_sql.ORDER_LINE_CSV_REJECTS, "rej") > 0
    counts = {r.kind: r["count"] for r in classified.groupBy("kind").count().collect()}
    assert sum(counts.values()) == read_table(spark, base, "order_line_csv").count()
