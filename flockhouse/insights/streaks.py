"""Cell group attendance and absence streaks per person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from flockhouse.functions.dates import date_from_key, year_from_key
from flockhouse.functions.measures import sum_or_zero
from flockhouse.star.model import Star

_PERSON_IN_GROUP = ("member_key", "cg_key")


def cg_attendance_streaks(star: Star) -> DataFrame:
    """Return attendance counts, longest presence and absence runs, and the current absence run per person and group.

    Only counts meetings that were held by the reporting date and have an attendance record for the person.
    """
    held_meetings = star["fact_cg_submission"].filter(col("cancelled") == 0)
    attendance = star.dated("fact_cg_attendance", until=star.as_of).join(
        held_meetings, "event_key", "left_semi"
    )
    single_meeting_runs = attendance.select(
        *_PERSON_IN_GROUP,
        year_from_key().alias("year"),
        (col("attended") == 1).alias("is_present"),
        struct("date_key", "event_key").alias("last"),
        lit(1).alias("length"),
    )
    # Merge runs within each year first, so no task has to sort every record for one person and group.
    runs = _merge_adjacent_runs(_merge_adjacent_runs(single_meeting_runs, "year"))
    is_present = col("is_present")
    length = col("length")
    presences = when(is_present, length).otherwise(0)
    absences = when(is_present, 0).otherwise(length)
    return runs.groupBy(*_PERSON_IN_GROUP).agg(
        sum_or_zero(length).alias("meetings"),
        sum_or_zero(presences).alias("presences"),
        F.max(presences).alias("longest_presence_run"),
        F.max(absences).alias("longest_absence_run"),
        max_by(absences, "last").alias("current_absence_run"),
        F.max(when(is_present, date_from_key("last.date_key"))).alias("last_present"),
    )


def _merge_adjacent_runs(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge adjacent runs with the same attendance status (gaps and islands).

    Runs belong to the same island if they are preceded by the same number of runs of the opposite status.
    """
    window = Window.partitionBy(*_PERSON_IN_GROUP, *partition_cols).orderBy("last")
    is_present = col("is_present")
    island_id = when(is_present, count_if(~is_present).over(window)).otherwise(
        count_if(is_present).over(window)
    )
    return (
        runs.withColumn("others_before", island_id)
        .groupBy(*_PERSON_IN_GROUP, *partition_cols, "is_present", "others_before")
        .agg(F.max("last").alias("last"), F.sum("length").alias("length"))
    )
