"""Column expressions shared by the operators.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays inside
whole-stage code generation and never runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class ReportPeriod:
    """Half-open reporting period ``[start, end)`` on order dates.

    The default is calendar year 2024, the year every revenue and cohort report covers.
    """

    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2025, 1, 1)

    @classmethod
    def year(cls, year: int) -> "ReportPeriod":
        return cls(dt.date(year, 1, 1), dt.date(year + 1, 1, 1))

    def contains(self, date_col: Column) -> Column:
        """Predicate on a DATE column; compares dates so Parquet can push it down."""
        return (date_col >= F.lit(self.start)) & (date_col < F.lit(self.end))


DEFAULT_PERIOD = ReportPeriod()


def year_month(date_col: Column) -> Column:
    """``yyyy-MM`` text of a date, the month key of every monthly report."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(ym_col: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` string, for month arithmetic on month keys."""
    return F.substring(ym_col, 1, 4).cast("int") * 12 + F.substring(ym_col, 6, 2).cast("int") - 1


def utc_date(ts_col: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(date_col: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on a date."""
    return F.unix_date(date_col).cast("long") * F.lit(MICROS_PER_DAY)


def as_double(col: Column) -> Column:
    """Exact decimal sums are converted to DOUBLE only in the final projection."""
    return col.cast("double")


def ratio_half_away(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals, as DOUBLE.

    Works on exact values (decimals or integers) with integral division, so the result does not
    depend on binary floating point: ``round(|n| / |d|) = (2 * 10^p * |n| + |d|) div (2 * |d|)``,
    then the sign of ``n * d``. A zero denominator gives 0.0.
    """
    scale = 10**places
    n_abs = F.abs(numerator).cast("decimal(38,2)")
    d_abs = F.abs(denominator).cast("decimal(38,2)")
    # ``div`` is SQL integral division; on decimals Spark computes it exactly.
    units = F.call_function("div", F.lit(2 * scale) * n_abs + d_abs, F.lit(2) * d_abs)
    signed = F.when((numerator < 0) != (denominator < 0), -units).otherwise(units)
    return (
        F.when(denominator == 0, F.lit(0.0))
        .otherwise(signed.cast("long").cast("double") / F.lit(float(scale)))
    )


def float_text(price_col: Column) -> Column:
    """Text of a 2-decimal amount written as a floating-point number.

    Gives the shortest decimal text that reads back as the same double, with at least one digit
    after the point and never an exponent: ``0.0``, ``-1.5``, ``-24.99``, ``-12345678901234.5``.
    """
    shortest = price_col.cast("double").cast("string").cast("decimal(38,2)").cast("string")
    plain = F.regexp_replace(shortest, "0+$", "")
    return F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
