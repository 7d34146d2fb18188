"""Calendar cycle labels of a date, all native expressions starting at 1.

A granularity is a calendar cycle such as ``month_in_year``; a label is one of its values.
Week counts within a period use the Thursday rule: a Monday-to-Sunday week belongs to the
period holding its Thursday, and week 1 is the week holding the period's first Thursday.
Labels depend on the date only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All sixteen granularities in their fixed order (ties in priority keep this order).
GRANULARITIES = (
    "year", "semester_in_year", "quarter_in_year", "month_in_year", "month_in_semester",
    "month_in_quarter", "quarter_in_semester", "day_in_year", "day_in_semester",
    "day_in_quarter", "day_in_month", "day_in_week", "week_in_year", "week_in_semester",
    "week_in_quarter", "week_in_month",
)

# The twelve granularities tested for seasonality (year and day counts within long
# periods are left out).
CANDIDATES = (
    "semester_in_year", "quarter_in_year", "month_in_year", "month_in_semester",
    "month_in_quarter", "quarter_in_semester", "day_in_month", "day_in_week", "week_in_year",
    "week_in_semester", "week_in_quarter", "week_in_month",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def semester_start(d: Column) -> Column:
    """First day of the half-year holding ``d``."""
    return F.make_date(F.year(d), F.when(F.month(d) <= 6, 1).otherwise(7), F.lit(1))


def _week_of_period(thursday: Column, start: Column) -> Column:
    return (F.floor(F.datediff(thursday, start) / 7) + 1).cast("int")


def labels(ds, true_quarter_in_semester: bool = False) -> dict[str, Column]:
    """The sixteen labels of date column ``ds`` as ``{granularity: column}``.

    ``quarter_in_semester`` is month parity (1 for odd months, 2 for even) as the
    modelling code has always used it; ``true_quarter_in_semester=True`` gives the
    quarter within its half-year instead.
    """
    d = _col(ds)
    m = F.month(d)
    thursday = F.date_add(d, 3 - F.weekday(d))
    qis = (F.when(F.quarter(d) % 2 == 1, 1).otherwise(2) if true_quarter_in_semester
           else F.when(m % 2 == 1, 1).otherwise(2))
    out = {
        "year": F.year(d),
        "semester_in_year": F.when(m <= 6, 1).otherwise(2),
        "quarter_in_year": F.quarter(d),
        "month_in_year": m,
        "month_in_semester": (m - 1) % 6 + 1,
        "month_in_quarter": (m - 1) % 3 + 1,
        "quarter_in_semester": qis,
        "day_in_year": F.dayofyear(d),
        "day_in_semester": F.datediff(d, semester_start(d)) + 1,
        "day_in_quarter": F.datediff(d, F.trunc(d, "quarter")) + 1,
        "day_in_month": F.dayofmonth(d),
        "day_in_week": F.weekday(d) + 1,
        "week_in_year": F.weekofyear(d),
        "week_in_semester": _week_of_period(thursday, semester_start(thursday)),
        "week_in_quarter": _week_of_period(thursday, F.trunc(thursday, "quarter")),
        "week_in_month": _week_of_period(thursday, F.trunc(thursday, "month")),
    }
    return {k: v.cast("int") for k, v in out.items()}
