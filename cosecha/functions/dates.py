"""Date expressions: boarding dates, weekly batch codes and week labels.

All are native column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c) -> Column:
    """Read a number or text of exactly eight digits ``yyyyMMdd`` as a date.

    Null when the value is null, has another number of digits or names no real day
    (day 00, 31 April, 29 February outside leap years).
    """
    s = _col(c).cast("string")
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def batch_end(code) -> Column:
    """End date (Sunday) of a batch code ``ddddMMyy``: characters 3 to 8 as ``ddMMyy``.

    Two-digit years are read as 2000 to 2099; null when they do not form a real date.
    """
    s = F.substring(_col(code), 3, 6)
    return F.when(s.rlike("^[0-9]{6}$"), F.try_to_date(s, "ddMMyy"))


def batch_start(code) -> Column:
    """Start date (Monday) of a batch: six days before its end date.

    It is never rebuilt from the end date's month, so weeks spanning two months are right.
    """
    return F.date_sub(batch_end(code), 6)


def week_monday(d) -> Column:
    """Monday of the Monday-to-Sunday week holding date ``d``."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def week_sunday(d) -> Column:
    """Sunday ending the Monday-to-Sunday week holding date ``d``; labels weekly rollups."""
    d = _col(d)
    return F.date_add(d, 6 - F.weekday(d))


def batch_code(d) -> Column:
    """Weekly batch code of date ``d``: Monday's day ``dd`` then Sunday's ``ddMMyy``."""
    monday = week_monday(d)
    return F.concat(F.date_format(monday, "dd"), F.date_format(F.date_add(monday, 6), "ddMMyy"))
