"""Exact money arithmetic and the two rounding rules the reports use.

Money stays decimal end to end. Ratios are divided in decimal with enough scale
that rounding the quotient half up is exact, then turned into doubles only for
output. The pandas-style figures round doubles half to even (``rint``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hundred() -> Column:
    return F.lit(100).cast(T.DecimalType(3, 0))


def exact(col: Column, scale: int = 2) -> Column:
    """Cast to a decimal wide enough for sums of money (or counts, with scale 0)."""
    return col.cast(T.DecimalType(22, scale))


def pct(part: Column, whole: Column, places: int = 1, scale: int = 2) -> Column:
    """100 x part / whole, exact, rounded half up to ``places``; null when whole is 0 or null."""
    return F.round(F.try_divide(exact(part, scale) * hundred(), exact(whole, scale)), places).cast("double")


def mean_half_up(total: Column, count: Column, places: int, scale: int = 2) -> Column:
    """total / count rounded half up (decimal result); null when count is 0."""
    return F.round(F.try_divide(exact(total, scale), exact(count, 0)), places)


def half_even(x: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy does."""
    factor = float(10 ** places)
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def month_label(d: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` (null stays null)."""
    return F.date_format(d, "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_number(d: Column) -> Column:
    """Months since year 0, so that calendar months can be counted and compared."""
    return F.year(d) * 12 + F.month(d) - 1


def month_start(number: Column) -> Column:
    """First day of the month with this :func:`month_number`."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))
