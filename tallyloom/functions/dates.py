"""Lenient day-month-year dates such as ``05-3月-79``, and calendar days in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, '-', month, '月-', then a four- or two-digit year; anything after is ignored.
HIRE_DATE_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})月-([0-9]{4}|[0-9]{2})"


def lenient_hire_date(text: Column, century_start: int = 1950) -> Column:
    """Read ``d-m月-y`` text as a date.

    The date is 1 January of the year plus ``m - 1`` months plus ``d - 1``
    days, so out-of-range days and months roll over (``31-2月-81`` is
    1981-03-03).  A two-digit year ``yy`` falls in the hundred years starting
    at ``century_start``.  Text that does not match gives null.
    """
    matched = text.rlike(HIRE_DATE_PATTERN)
    day = F.regexp_extract(text, HIRE_DATE_PATTERN, 1).try_cast("int")
    month = F.regexp_extract(text, HIRE_DATE_PATTERN, 2).try_cast("int")
    year_text = F.regexp_extract(text, HIRE_DATE_PATTERN, 3)
    year_digits = year_text.try_cast("int")
    year = F.when(
        F.length(year_text) == 2,
        F.lit(century_start) + F.pmod(year_digits - F.lit(century_start % 100), F.lit(100)),
    ).otherwise(year_digits)
    first_of_year = F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
    return F.when(
        matched,
        F.date_add(F.add_months(first_of_year, month - F.lit(1)), day - F.lit(1)),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))
