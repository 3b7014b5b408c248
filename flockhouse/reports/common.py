"""Filtering and sorting helpers shared across report modules."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from flockhouse import codes
from flockhouse.star.model import Star


def sort_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending with nulls last, so rows without a congregation appear at the end of a report.

    The remaining columns break ties, which makes the order deterministic and spreads skewed sort keys across tasks.
    """
    return rows.orderBy(*map(asc_nulls_last, dict.fromkeys([*columns, *rows.columns])))


def active_people(star: Star) -> DataFrame:
    return star["dim_member"].filter(col("user_status") == codes.ACTIVE)


def filter_with_congregation(rows: DataFrame) -> DataFrame:
    return rows.filter(col("congregation_key").isNotNull())


def flag_people(people: DataFrame, lookup: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column for whether each `member_key` exists in `lookup`, which may contain duplicates."""
    lookup_keys = (
        lookup.select("member_key").distinct().withColumn(flag_column, lit(True))
    )
    return people.join(lookup_keys, "member_key", "left").fillna({flag_column: False})


def active_groups(star: Star) -> DataFrame:
    """Return cell groups that belong to a congregation and are not archived."""
    return filter_with_congregation(star["dim_cell_group"]).filter(
        col("status") != codes.ARCHIVED_GROUP
    )


def completed_courses(star: Star, until: date = date.max) -> DataFrame:
    """Return discipleship enrolments completed within the date dimension's range, up to `until`."""
    enrolments = star.dated("fact_discipleship", until=until, key="completed_date_key")
    return enrolments.filter(col("status") == codes.COMPLETED)
