"""Date expressions used across the models. All are native column expressions."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(d: str | Column) -> Column:
    """First day of the month, as a DATE (``date_trunc`` would give a TIMESTAMP)."""
    return F.trunc(_c(d), "month")


def quarter_start(d: str | Column) -> Column:
    return F.trunc(_c(d), "quarter")


def year_start(d: str | Column) -> Column:
    return F.trunc(_c(d), "year")


def next_month_start(d: str | Column) -> Column:
    """The first month start on or after ``d``."""
    return F.date_add(F.last_day(F.date_sub(_c(d), 1)), 1)


def months_crossed(start: str | Column, end: str | Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: Jan 31 to Feb 1 is 1. Negative allowed."""
    s, e = _c(start), _c(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("long")


def snapshot_anchor(today: dt.date | None = None, months_back: int = 12) -> dt.date:
    """The date ``months_back`` months before ``today``, so that a label window of that length has closed; the
    last day of the month where it has no such day."""
    today = today or dt.date.today()
    year, month = divmod(today.year * 12 + today.month - 1 - months_back, 12)
    return dt.date(year, month + 1, min(today.day, calendar.monthrange(year, month + 1)[1]))


def age_years(birth: str | Column, at: str | Column) -> Column:
    """Age as the nearest whole number of years: days / 365.25, rounded half away from zero."""
    return F.round(F.datediff(_c(at), _c(birth)) / F.lit(365.25)).cast("long")


def elapsed_months(start: str | Column, end: str | Column) -> Column:
    """Duration in months as days / 30.44, to one decimal, for survival analysis."""
    return F.round(F.datediff(_c(end), _c(start)) / F.lit(30.44), 1)


def tenure_years(months: str | Column) -> Column:
    return F.round(_c(months) / F.lit(12.0), 2)


def midnight_utc(d: str | Column) -> Column:
    """The instant at which a date begins in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_c(d)).cast("long") * F.lit(86400))


def is_active(hire: str | Column, exit_: str | Column, at: str | Column) -> Column:
    """Employment spell ``[hire, exit)`` contains ``at``; a NULL exit means still employed."""
    h, e, a = _c(hire), _c(exit_), _c(at)
    return (h <= a) & (e.isNull() | (e > a))


def month_starts_between(first: str | Column, last: str | Column) -> Column:
    """Array of month starts from ``first`` to ``last`` inclusive; empty when ``last`` < ``first``."""
    f, l_ = _c(first), _c(last)
    return F.when(l_ >= f, F.sequence(f, l_, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
