"""Birthdate validation and calendar ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A birthdate is text of the form YYYY-MM-DD (after trimming) naming a real day.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: Column | str | dt.date | None) -> Column:
    """A reference date: a column, a ``date``, ISO text (a literal, not a column
    name), or today when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def valid_date(text: Column | str) -> Column:
    """Trimmed YYYY-MM-DD text as a date; NULL for malformed or impossible days."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def _months(birth: Column, as_of: Column) -> Column:
    # Calendar months from birth to as_of: whole months plus day difference / 31,
    # with no fraction when the days match or both days are month ends.
    return F.months_between(as_of, birth, roundOff=False)


def age_years(birth: Column | str, as_of: Column | str | dt.date | None = None) -> Column:
    """Age in whole calendar years (negative for future births)."""
    m = _months(_col(birth), as_date(as_of))
    return F.floor(m / 12)


def age_breakdown(birth: Column | str, as_of: Column | str | dt.date | None = None) -> dict[str, Column]:
    """Age as whole years, leftover months and leftover days.

    Days are counted from the birthdate shifted by the whole months (the day
    clamped to the end of a shorter month) to the reference date.
    """
    b = _col(birth)
    a = as_date(as_of)
    m = _months(b, a)
    years = F.floor(m / 12)
    months = F.floor(m % 12)
    days = F.datediff(a, F.add_months(b, (years * 12 + months).cast("int"))).cast("long")
    return {"age_in_year": years, "age_in_month": months, "age_in_day": days}
