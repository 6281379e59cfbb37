"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_trim(c: Column) -> Column:
    """Trim ASCII spaces at both ends; full-width spaces and newlines stay."""
    return F.btrim(c, F.lit(" "))


def blank(c: Column) -> Column:
    """NULL or empty after trimming ASCII spaces (never NULL itself)."""
    return c.isNull() | (ascii_trim(c) == "")


def band(value: Column, bounds: Sequence[tuple[str, float | int, str]], otherwise: str | None) -> Column:
    """First-match-wins banding: ``bounds`` holds (operator, limit, label).

    Operators are ``<``, ``<=``, ``>`` and ``>=``; a NULL value falls through to
    ``otherwise``.
    """
    ops = {
        "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b,
        ">": lambda a, b: a > b,
        ">=": lambda a, b: a >= b,
    }
    expr = None
    for op, limit, label in bounds:
        cond = ops[op](value, F.lit(limit))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def day_of_week_sun0(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(d) - 1


def _whole_years(start: Column, end: Column) -> Column:
    years = F.year(end) - F.year(start)
    before = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return years - F.when(before, 1).otherwise(0)


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``; a 29 February birthday is
    reached on 1 March. A birth date after ``as_of`` gives the whole years the
    other way round, negated (truncation toward zero, like the year part of
    an interval): a day later is 0, a year and a day later -1."""
    return F.when(birth <= as_of, _whole_years(birth, as_of)).otherwise(-_whole_years(as_of, birth)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(ts)


def fractional_hours(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional hours, from microsecond instants."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(3.6e9)


def minor_to_major(c: Column, places: int = 2) -> Column:
    """Minor currency units to major ones: x / 100 rounded to ``places``."""
    return F.round(c.cast("decimal(38,0)") / F.lit(100), places)
