"""Date expressions that are independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    month,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

from seatmeter.schema import ReportFamily

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WORKING_DAYS_PER_WEEK = 5

_ISO_DATE_SQL = {
    "YYYY-MM-DD": "date",
    "MM-DD-YYYY": "concat(substr(date, 7), '-', substr(date, 1, 5))",
}
_SECONDS_PER_DAY = 86_400
_EPOCH_WEEKDAY = WEEKDAY_NAMES.index("Thursday")


def report_day_sql(family: ReportFamily, strict: bool = False) -> str:
    """Return SQL that parses the ``date`` column, accepting only valid dates in the family's exact format.

    Any other value yields null, or fails the query if ``strict`` is set. A null date stays null in both modes.
    """
    date_format = family.date_layout
    pattern = re.sub("[YMD]", "[0-9]", date_format.replace("YYYY", "(?!0000)YYYY"))
    parse_sql = f"CASE WHEN date RLIKE r'^{pattern}\\z' THEN try_cast({_ISO_DATE_SQL[date_format]} AS DATE) END"
    if not strict:
        return parse_sql
    error_sql = f"raise_error('Malformed date, expected {date_format}: ' || date)"
    return f"coalesce({parse_sql}, CASE WHEN date IS NOT NULL THEN {error_sql} END)"


def year_month_sql(day: str) -> str:
    """Return SQL that formats a date as ``YYYY-MM``."""
    return f"substr(CAST({day} AS STRING), 1, 7)"


def weekday_name_sql(day: str) -> str:
    """Return SQL for the English weekday name of a date."""
    return f"elt(weekday({day}) + 1, {', '.join(map(repr, WEEKDAY_NAMES))})"


def report_day(family: ReportFamily) -> Column:
    """Parse the ``date`` column, returning null for malformed values."""
    return expr(report_day_sql(family))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def week_number(day: Column | str) -> Column:
    """Return a sequential week index for a date. Weeks run from Monday to Sunday."""
    return floor((unix_date(day) + _EPOCH_WEEKDAY) / 7).cast("int")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for a date, so that consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def year_month(month_col: str = "month") -> Column:
    """Format a :func:`month_number` column as ``YYYY-MM``, aliased to ``year_month``."""
    return expr(
        year_month_sql(f"make_date({month_col} DIV 12, {month_col} % 12 + 1, 1)")
    ).alias("year_month")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
