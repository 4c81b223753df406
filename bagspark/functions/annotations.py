"""Column expressions that turn raw annotation fields into model attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed scaling bounds of the two numeric attributes (lower, upper), as the
# models were trained with them: age in years and lymphocyte count.
AGE_BOUNDS = (24.97, 103.15)
COUNT_BOUNDS = (2.28, 295.0)

# Reference date for ages, so that results do not drift with the wall clock.
DEFAULT_AS_OF = "2024-03-01"

DAYS_PER_YEAR = 365.25

_SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_DASH_DATE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_flag(gender: str | Column) -> Column:
    """1 for 'F' or any value holding a lowercase 'f', else 0; null stays null.

    Case matters on purpose: 'female' is 1 while 'Female' is 0, which is how
    the attribute was encoded when the models were trained.
    """
    g = _col(gender)
    return (F.when(g.isNull(), F.lit(None))
            .when((g == F.lit("F")) | g.contains("f"), F.lit(1))
            .otherwise(F.lit(0))).cast("int")


def parse_birth_date(dob: str | Column) -> Column:
    """Mixed-format birth date.

    A value with '/' is month/day/year, else one with '-' is day-month-year;
    day and month have one or two digits and the year four.  Anything else
    (spaces, two-digit years, ISO dates, impossible dates) is null.
    """
    d = _col(dob)
    return (F.when(d.contains("/") & d.rlike(_SLASH_DATE), F.try_to_date(d, "M/d/yyyy"))
            .when(~d.contains("/") & d.contains("-") & d.rlike(_DASH_DATE),
                  F.try_to_date(d, "d-M-yyyy")))


def age_years(birth_date: str | Column, as_of: str | dt.date = DEFAULT_AS_OF) -> Column:
    """Whole days from birth to ``as_of``, divided by 365.25."""
    return F.datediff(F.lit(str(as_of)).cast("date"), _col(birth_date)) / F.lit(DAYS_PER_YEAR)


def scale_fixed(value: str | Column, bounds: tuple[float, float]) -> Column:
    """Min-max scaling with constant bounds, not clipped."""
    lo, hi = bounds
    return (_col(value) - F.lit(lo)) / F.lit(hi - lo)
