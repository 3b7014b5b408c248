"""Unified view of member activity across the attendance and serving fact tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from flockhouse.operators.tables import union_by_name
from flockhouse.star.model import Star

CELL_GROUP, CHECKIN, SHIFT, ABSENCE = range(4)


def get_activities_and_absences(star: Star, since: date = date.min) -> DataFrame:
    """Return attendance records, check-ins and shifts with a non-null member key, from `since` to `star.as_of`.

    The output columns are `member_key`, `date_key` and `kind` (one of this module's activity constants).
    """
    kind_by_table = {
        "fact_cg_attendance": when(col("attended") == 1, CELL_GROUP).otherwise(ABSENCE),
        "fact_celebration_attendance": lit(CHECKIN),
        "fact_serving": lit(SHIFT),
    }
    activities_df = union_by_name(
        star.dated(fact_table, since, star.as_of).select(
            "member_key", "date_key", kind.alias("kind")
        )
        for fact_table, kind in kind_by_table.items()
    )
    return activities_df.filter(col("member_key").isNotNull())


def get_activities(star: Star) -> DataFrame:
    """Return member activity records, excluding absences."""
    return get_activities_and_absences(star).filter(col("kind") != ABSENCE)
