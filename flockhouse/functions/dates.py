"""Helpers for dates and yyyyMMdd date keys, all independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    month,
    replace,
    rpad,
    substring,
    unix_seconds,
    weekofyear,
    when,
)

ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
SECONDS_PER_DAY = 86_400
NAME_WIDTH = len("September")


def to_date_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd date key."""
    return day.year * 10_000 + day.month * 100 + day.day


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def add_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    target_month_end = month_end(date(year, month_index + 1, 1))
    return target_month_end.replace(day=min(day.day, target_month_end.day))


def date_key(date_col: Column | str) -> Column:
    return F.year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def year_from_key(key_col: str = "date_key") -> Column:
    return (col(key_col) / 10_000).cast("int")


def year_month_from_key(key_col: str = "date_key") -> Column:
    """Extract the yyyyMM part of a date key."""
    return (col(key_col) / 100).cast("int")


def month_from_key(key_col: str = "date_key") -> Column:
    return year_month_from_key(key_col) % 100


def date_from_key(key_col: str = "date_key") -> Column:
    return make_date(
        year_from_key(key_col), month_from_key(key_col), col(key_col) % 100
    )


def year_and_month(key_col: str = "date_key") -> list[Column]:
    """Derive the `year` and `month` grouping columns from a date key, avoiding a join to the date dimension."""
    return [
        year_from_key(key_col).alias("year"),
        month_from_key(key_col).alias("month"),
    ]


def year_and_week(iso_week_years: bool, key_col: str = "date_key") -> list[Column]:
    """Derive the `year` and `week_of_year` grouping columns from a date key. The week is always the ISO week."""
    year = (
        extract(lit("YEAROFWEEK"), date_from_key(key_col))
        if iso_week_years
        else year_from_key(key_col)
    )
    return [
        year.alias("year"),
        weekofyear(date_from_key(key_col)).alias("week_of_year"),
    ]


def leading_date_key(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd prefix of `text` into a date key, or null if invalid. Any time or offset is ignored."""
    prefix = substring(text, 1, 10)
    is_valid_date = prefix.rlike(ISO_DATE) & prefix.try_cast("date").isNotNull()
    return when(is_valid_date, replace(prefix, lit("-")).try_cast("int"))


def local_date(timestamp_col: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to its local date in `time_zone`."""
    local_timestamp = (
        timestamp_col
        if time_zone == "UTC"
        else from_utc_timestamp(timestamp_col, time_zone)
    )
    return date_from_unix_date(
        floor(unix_seconds(local_timestamp) / SECONDS_PER_DAY).cast("int")
    )


def age_in_years(birth_key: Column, as_of: date) -> Column:
    """Return the age in whole years on `as_of`. A 29 February birthday falls on 1 March in non-leap years."""
    return floor((to_date_key(as_of) - birth_key) / 10_000)


def padded_month_name(date_col: Column | str) -> Column:
    """Return the English month name, right-padded with spaces to `NAME_WIDTH` to match the dashboard filters."""
    return rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " ")


def padded_day_name(date_col: Column | str) -> Column:
    return rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " ")
