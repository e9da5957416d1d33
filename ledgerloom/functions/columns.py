"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the four separators
# U+001C..U+001F. Java's (?U)\s is the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def ntz(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal. Python datetimes become zoned timestamps read in the
    driver's local time, so they go through their text form instead."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def unicode_strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, no-break spaces, line breaks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def full_name(first: Column, last: Column) -> Column:
    """Both name parts stripped and joined by one space; null when either part is null."""
    return F.concat(unicode_strip(first), F.lit(" "), unicode_strip(last))


# Age bands by completed years: (lower bound, label), checked from the top.
AGE_BANDS = ((65, "65+"), (55, "55-64"), (45, "45-54"), (35, "35-44"), (25, "25-34"))
YOUNGEST_BAND = "18-24"


def completed_years(birth: Column, as_of: dt.date | Column) -> Column:
    """Whole years from birth to as_of; the birthday counts once as_of's month and day reach it."""
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    years = F.year(ref) - F.year(birth)
    before_birthday = (F.month(ref) * 100 + F.dayofmonth(ref)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return years - F.when(before_birthday, 1).otherwise(0)


def age_band(birth: Column, as_of: dt.date | Column) -> Column:
    """Age band label; anyone younger than 25, under-18s included, is in the youngest band."""
    age = completed_years(birth, as_of)
    expr = None
    for low, label in AGE_BANDS:
        expr = F.when(age >= low, label) if expr is None else expr.when(age >= low, label)
    return F.when(birth.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(YOUNGEST_BAND))


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def year_month(ts: Column) -> Column:
    """Calendar month as the integer YYYYMM, the fact's partition value."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def floor_to_second(ts: Column) -> Column:
    """Drop the fraction of a second, keeping the timestamp without zone.

    Built from the timestamp's parts, so no session time zone is involved."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))


def floor_to_hour(ts: Column) -> Column:
    """Start of the hour, as a timestamp without zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def half_up_ratio(total: Column, n: Column, scale: int = 2) -> Column:
    """total / n rounded half away from zero at ``scale`` decimals, computed exactly.

    Decimal division in Spark rounds the quotient at an intermediate scale before any
    second rounding, which can turn a value just under a half into a half. Splitting the
    scaled total into quotient and remainder keeps every step exact.
    """
    unit = 10 ** scale
    units = (total * F.lit(unit)).cast("decimal(38,0)")
    d = n.cast("decimal(20,0)")
    rem = units % d
    quo = ((units - rem) / d).cast("decimal(38,0)")
    bump = F.when(F.abs(rem) * 2 >= d, F.signum(units).cast("decimal(38,0)")).otherwise(F.lit(0).cast("decimal(38,0)"))
    return F.when(n > 0, ((quo + bump) / F.lit(unit)).cast(f"decimal(18,{scale})"))
