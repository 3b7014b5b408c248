"""Strict parsers for JSON scalars in VARIANT columns. A type mismatch yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, when

from flockhouse.functions.dates import ISO_DATE


def as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_whole_number(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_digit_string(value: Column) -> Column:
    """Parse a string of digits as a 64-bit integer."""
    return _string_if_matches(value, r"\d+").try_cast("bigint")


def as_date(value: Column) -> Column:
    return _string_if_matches(value, ISO_DATE).try_cast("date")


def as_utc_time(value: Column) -> Column:
    """A time written like 2025-01-05T02:00:00Z."""
    return _string_if_matches(value, ISO_DATE + r"T\d{2}:\d{2}:\d{2}Z").try_cast(
        "timestamp_ltz"
    )


def _string_if_matches(value: Column, pattern: str) -> Column:
    return when(as_string(value).rlike(rf"^{pattern}\z"), value.try_cast("string"))
