"""Strict date and timestamp parsing, and date arithmetic. Results are independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    lit,
    month,
    regexp_substr,
    try_to_date,
    try_to_timestamp,
    unix_seconds,
    weekofyear,
    year,
)

from tablewright.functions.names import ColumnOrName, column

_UTC_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z\z"
)
_UTC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_SECONDS_PER_DAY = 86_400
_DAYS_PER_YEAR = 365


def parse_date(text: ColumnOrName, layout: str = "yyyy-MM-dd") -> Column:
    """Parse `text` as a date, returning null unless it is valid and matches the `layout` format exactly.

    The format combines yyyy, yy (meaning 20yy), MM, M, dd and d with punctuation. Other letters raise ValueError,
    which catches the common mistake of using `mm` (minutes) for the month.
    """
    pattern = ""
    for token in (match.group() for match in re.finditer(r"([A-Za-z])\1*|.", layout)):
        if token.isalpha() and token not in _FIELD_PATTERNS:
            raise ValueError(
                f"{token!r} in {layout!r} is not one of the date fields {list(_FIELD_PATTERNS)}"
            )
        pattern += _FIELD_PATTERNS.get(token, re.escape(token))
    return try_to_date(regexp_substr(column(text), lit(rf"\A{pattern}\z")), layout)


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp formatted like 2015-03-04T05:06:07.000Z, returning null if it is invalid."""
    return try_to_timestamp(
        regexp_substr(column(text), lit(_UTC_TIME_PATTERN)), lit(_UTC_TIME_FORMAT)
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its calendar date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(column(timestamp)) / _SECONDS_PER_DAY).cast("int")
    )


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference between two dates in 365-day years."""
    return datediff(column(end), column(start)) / _DAYS_PER_YEAR


def extract_date_parts(date: ColumnOrName) -> list[Column]:
    """Extract date parts as named columns. Sunday is weekday 1 and week numbers follow ISO 8601."""
    date = column(date)
    return [
        year(date).alias("year_no"),
        month(date).alias("month_no"),
        dayofmonth(date).alias("day_of_month"),
        dayofyear(date).alias("day_of_year"),
        dayofweek(date).alias("day_of_week"),
        weekofyear(date).alias("week_no"),
    ]
