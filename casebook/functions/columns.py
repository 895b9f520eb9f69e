"""Column expressions shared by the jobs: ratios, text parts, dates and rules.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """numerator / denominator * 100 in floating point.

    NULL when either side is NULL or the denominator is 0, instead of an
    error (ANSI mode) or an infinity. The division happens before the
    multiplication, as in the original report formulas.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * F.lit(100.0)


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """numerator / denominator in floating point, NULL on a zero or NULL side."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def strip_space(c: ColumnLike) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def name_key(c: ColumnLike) -> Column:
    """Case- and padding-insensitive form of a name: stripped and lower-cased."""
    return F.lower(strip_space(c))


def id_key(c: ColumnLike) -> Column:
    """Canonical form of an identifier: stripped and upper-cased."""
    return F.upper(strip_space(c))


def month_start(c: ColumnLike) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def week_start_monday(c: ColumnLike) -> Column:
    """The Monday on or before a date."""
    d = _col(c)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def months_between_calendar(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def day_start_micros(day: ColumnLike, plus_days: int = 0) -> Column:
    """Microseconds since the epoch at UTC midnight starting ``day + plus_days``.

    Comparing this with ``unix_micros(timestamp)`` is independent of the
    session time zone.
    """
    return (F.unix_date(_col(day)).cast("long") + F.lit(plus_days)) * F.lit(86_400_000_000)


def recorded_late(recorded_at: ColumnLike, order_date: ColumnLike, days: int) -> Column:
    """True when the row landed at or after midnight of ``order_date + days``.

    NULL when ``order_date`` is NULL.
    """
    return F.unix_micros(_col(recorded_at)) >= day_start_micros(order_date, days)


def first_match_rate(amount: ColumnLike, rules: list[tuple[Column, int]], default_rate: int) -> Column:
    """``amount`` times the rate of the first rule whose condition is true.

    A rule whose condition is NULL does not match. Used for points: rates do
    not stack, the first matching rule wins.
    """
    rate = None
    for condition, value in rules:
        rate = F.when(condition, F.lit(value)) if rate is None else rate.when(condition, F.lit(value))
    rate = F.lit(default_rate) if rate is None else rate.otherwise(F.lit(default_rate))
    return _col(amount) * rate
