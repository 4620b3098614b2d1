"""Timestamp and calendar expressions.

A delivered hour is valid when, with surrounding white space trimmed, it has exactly
the shape ``yyyy-MM-dd HH:mm:ss`` and names a real date and time. The regular
expression enforces the shape; ``try_cast`` rejects impossible dates such as
February 30 or hour 24. Both stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlake.functions.text import trimmed

# Exact text shape of a delivered hour.
HOUR_TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour(text) -> Column:
    """Text to TIMESTAMP_NTZ, or NULL when it is missing or not a valid hour."""
    t = trimmed(_col(text))
    return F.when(t.rlike(HOUR_TEXT_SHAPE), t.try_cast("timestamp_ntz"))


def parse_hour_strict(text) -> Column:
    """Like :func:`parse_hour` but fails the job on text that is not a valid hour."""
    t = trimmed(_col(text))
    return F.when(t.rlike(HOUR_TEXT_SHAPE), t.cast("timestamp_ntz")).otherwise(
        F.raise_error(F.concat(F.lit("not a valid hour: "), F.coalesce(t, F.lit("NULL"))))
    )


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(text).cast("timestamp_ntz")


def in_year(ts, year: int) -> Column:
    """Half-open range test for one calendar year (prunes better than year(ts) = y)."""
    c = _col(ts)
    return (c >= ntz(f"{year:04d}-01-01 00:00:00")) & (c < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def weekday_name(ts) -> Column:
    """Full English day name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(ts), "EEEE")


def month_name(ts) -> Column:
    """Full English month name, 'January' to 'December'."""
    return F.date_format(_col(ts), "MMMM")


def month_text(ts) -> Column:
    """Two-digit month text, '01' to '12'."""
    return F.date_format(_col(ts), "MM")


def weekday_from_sunday(ts) -> Column:
    """Day number with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def weekday_from_monday(ts) -> Column:
    """Day number with Monday 0 through Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def week_end(ts) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``ts``."""
    c = _col(ts)
    return F.date_add(F.to_date(c), (F.lit(6) - F.weekday(c)).cast("int"))


def month_start(ts) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")


def month_end(ts) -> Column:
    return F.last_day(F.to_date(_col(ts)))


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later``, as wall-clock arithmetic (no time-zone shifts)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (TIMESTAMP_NTZ inputs)."""
    return micros_between(later, earlier).cast("double") / F.lit(3_600_000_000.0)
