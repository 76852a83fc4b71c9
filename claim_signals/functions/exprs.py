"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """Floating division that is null when the divisor is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def price(paid: str = "total_paid", claims: str = "total_claims") -> Column:
    """Paid per claim of one spend row; null for zero claims or null paid."""
    return safe_div(F.col(paid), F.col(claims))


def cents(col: Column | str) -> Column:
    """A dollar amount as whole cents.

    Money is summed in exact integer cents so that totals do not depend on
    the order in which partitions are combined.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0)).cast("long")


def money_sum(col: Column | str) -> Column:
    """Exact sum of a dollar column, returned as double dollars (null if all null)."""
    return F.sum(cents(col)).cast("double") / F.lit(100.0)


def round_half_up(x: Column, places: int) -> Column:
    """Round half away from zero, computed in doubles."""
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def fmt(x: Column, places: int) -> Column:
    """Fixed-point text of a number with `places` decimals (null stays null)."""
    return round_half_up(x, places).cast(f"decimal(38,{places})").cast("string")


def run_time(as_of: dt.datetime) -> Column:
    """A wall-clock run time as TIMESTAMP_NTZ, independent of any time zone.

    Built from text, so neither the Python process zone nor the session zone
    can shift it.
    """
    return F.to_timestamp_ntz(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))


def month_text(d: Column | str) -> Column:
    """A date as ``yyyy-MM`` text."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy-MM")


def percent_encode(text: Column) -> Column:
    """Percent-encoding of a query-string value with spaces as %20.

    Spark's ``url_encode`` follows form encoding; the replacements below turn
    it into the RFC 3986 style that search engines expect.
    """
    enc = F.url_encode(text)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return enc
