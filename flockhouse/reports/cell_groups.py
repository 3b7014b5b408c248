"""Cell group reports: attendance, leader visits and attendance submissions.

Attendance records can be heavily skewed toward one group, so the reports aggregate the fact table by group and
period before joining group names and zones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, when

from flockhouse import codes
from flockhouse.functions.congregations import congregation_label
from flockhouse.functions.dates import date_from_key, year_and_month
from flockhouse.functions.measures import percentage, rounded_ratio, sum_columns
from flockhouse.operators.tables import union_by_name
from flockhouse.reports.common import filter_with_congregation, active_groups, sort_by
from flockhouse.session import cut_lineage
from flockhouse.star.model import Star

WEEK = ("year", "week_of_year")
MONTH = ("year", "month")
ATTENDANCE_TOTALS = ("total_attended", "total_records")
ROLE_TOTALS = ("visitor_count", "leader_visits")
SUBMISSION_TOTALS = ("submitted_count", "total_events")


def cg_weekly_attendance(star: Star) -> DataFrame:
    """Return church-wide attendance per week. `week_start` is the week's earliest date with attendance records."""
    return (
        star.dated("fact_cg_attendance")
        .groupBy(*star.year_and_week())
        .agg(F.min("date_key").alias("first_key"), *attendance_totals())
        .select(
            *WEEK,
            date_from_key("first_key").alias("week_start"),
            *ATTENDANCE_TOTALS,
            attendance_rate(),
        )
        .transform(sort_by, *WEEK)
    )


def cg_health(star: Star) -> DataFrame:
    """Return the attendance rate and the visitor and leader record counts per congregation and month."""
    return (
        _aggregate_by_congregation(
            star, _monthly_attendance(star), MONTH, *ATTENDANCE_TOTALS, *ROLE_TOTALS
        )
        .select(
            "congregation_label",
            *MONTH,
            *ATTENDANCE_TOTALS,
            attendance_rate(),
            *ROLE_TOTALS,
        )
        .transform(sort_by, "congregation_label", *MONTH)
    )


def cg_health_with_submission(star: Star) -> DataFrame:
    """Return `cg_health` with the monthly submission rate, including months with data for only one of the two."""
    combined_totals = union_by_name(
        [_monthly_attendance(star), _submission_totals(star, year_and_month())]
    )
    return _aggregate_by_congregation(
        star,
        combined_totals,
        MONTH,
        *ATTENDANCE_TOTALS,
        *ROLE_TOTALS,
        *SUBMISSION_TOTALS,
    ).select(
        "congregation_label",
        *MONTH,
        *ATTENDANCE_TOTALS,
        attendance_rate(),
        *ROLE_TOTALS,
        *SUBMISSION_TOTALS,
        _submission_rate(),
    )


def cg_weekly_by_zone(star: Star) -> DataFrame:
    """Return attendance per zone and week. Absences are excluded, so `total_attended` equals `total_records`."""
    attended = star.dated("fact_cg_attendance").filter(col("attended") == 1)
    return sort_by(_weekly_attendance_by(star, attended, "zone"), "zone", *WEEK)


def cg_avg_by_zone(star: Star) -> DataFrame:
    """Return mean weekly attendance per zone and across all zones, excluding weeks without attendance records."""
    # Materialize the totals: they are read twice, and a subquery is not guaranteed to reuse the main query's work.
    zone_totals = cut_lineage(_zone_totals(star))
    return zone_totals.select(
        "zone",
        rounded_ratio(col("total_attended"), col("weeks")).alias(
            "avg_weekly_attendance"
        ),
        _mean_weekly_attendance(zone_totals).alias("all_zones_avg"),
    ).transform(sort_by, "zone")


def cg_churchwide_avg_by_zone(star: Star) -> DataFrame:
    """Return every zone, even those without attendance records, with the mean weekly attendance across all zones.

    This matches the zone average on the legacy dashboard. Use `cg_avg_by_zone` for per-zone averages.
    """
    return (
        star["dim_cell_group"]
        .select("zone")
        .distinct()
        .withColumn(
            "avg_weekly_attendance", _mean_weekly_attendance(_zone_totals(star))
        )
        .filter(col("avg_weekly_attendance").isNotNull())
        .transform(sort_by, "zone")
    )


def cg_weekly_rate_by_group(star: Star) -> DataFrame:
    """Return each group's weekly percentage of records marked present, merging groups with the same name and zone."""
    return (
        _weekly_attendance_by(star, star.dated("fact_cg_attendance"), "cg_name", "zone")
        .select("*", attendance_rate())
        .withColumnsRenamed(
            {"total_attended": "attended", "total_records": "total_members"}
        )
        .transform(sort_by, "zone", "cg_name", *WEEK)
    )


def cg_attendance_vs_roster(star: Star) -> DataFrame:
    """Compare each group's weekly distinct attendee count with its recorded size."""
    attendee_key = when(col("attended") == 1, col("member_key"))
    return (
        star.dated("fact_cg_attendance")
        .groupBy("cg_key", *star.year_and_week())
        .agg(count_distinct(attendee_key).alias("people_present"))
        .join(star["dim_cell_group"], "cg_key")
        .select("cg_key", "cg_name", *WEEK, "people_present", "cg_size")
        .withColumn("attendance_pct", percentage("people_present", "cg_size"))
    )


def pastor_attendance(star: Star) -> DataFrame:
    """Count the meetings each pastor led, per group and week."""
    return _office_holder_attendance(
        star,
        codes.PASTOR,
        codes.LEADER_ROLE,
        "times_attended",
        "full_name",
        "user_role",
    )


def zone_leader_visits(star: Star) -> DataFrame:
    """Count each zone leader's visits per group and week."""
    return _office_holder_attendance(
        star, codes.ZONE_LEADER, codes.VISITOR_ROLE, "times_visited", "full_name"
    )


def visitor_visitation(star: Star) -> DataFrame:
    """Count visits by non-members per group, across all dates."""
    non_members = star["dim_member"].filter(col("membership") == codes.VISITOR)
    return (
        star.focused_on(non_members, "member_key")["fact_cg_attendance"]
        .filter(col("user_role") == codes.VISITOR_ROLE)
        .join(non_members, "member_key", "left_semi")
        .groupBy("cg_key")
        .agg(
            count("*").alias("visitor_records"),
            count_if(col("attended") == 1).alias("visitors_present"),
        )
        .join(star["dim_cell_group"], "cg_key")
        .select("cg_key", "cg_name", "zone", "visitor_records", "visitors_present")
    )


def cg_submission_rate(star: Star) -> DataFrame:
    """Return the weekly attendance submission rate per congregation, excluding cancelled meetings."""
    return (
        _aggregate_by_congregation(
            star,
            _submission_totals(star, star.year_and_week()),
            WEEK,
            *SUBMISSION_TOTALS,
        )
        .select("*", _submission_rate())
        .transform(sort_by, "congregation_label", *WEEK)
    )


def cg_non_submissions(star: Star) -> DataFrame:
    """Return one row per meeting with an outstanding attendance submission, latest first."""
    return (
        _meetings_held(star)
        .filter(col("submitted") == 0)
        .join(filter_with_congregation(star["dim_cell_group"]), "cg_key")
        .orderBy(desc("date_key"), "zone", "cg_name", "event_key")
        .select(
            "cg_name", "zone", congregation_label(), date_from_key().alias("event_date")
        )
    )


def cg_active_sessions(star: Star) -> DataFrame:
    """Count held and cancelled meetings per week."""
    return (
        star.dated("fact_cg_submission")
        .groupBy(*star.year_and_week())
        .agg(
            count_if(col("cancelled") == 0).alias("active_sessions"),
            count_if(col("cancelled") == 1).alias("cancelled_sessions"),
        )
        .transform(sort_by, *WEEK)
    )


def cg_scheduled_pct(star: Star) -> DataFrame:
    """Return scheduled meetings as a percentage of expected meetings, per congregation and year.

    One meeting is expected per active group for each week in which the congregation scheduled any.
    """
    groups = active_groups(star).select("cg_key", congregation_label())
    scheduled = (
        star.dated("fact_cg_submission")
        .join(groups, "cg_key")
        .select("congregation_label", *star.year_and_week())
        .groupBy("congregation_label", "year")
        .agg(
            count("*").alias("total_events"),
            count_distinct("week_of_year").alias("week_count"),
        )
    )
    group_counts = groups.groupBy("congregation_label").agg(
        count("*").alias("cg_count")
    )
    expected_meetings = col("week_count") * col("cg_count")
    return scheduled.join(group_counts, "congregation_label").withColumn(
        "scheduled_pct", percentage("total_events", expected_meetings)
    )


def attendance_rate() -> Column:
    return percentage(*ATTENDANCE_TOTALS).alias("attendance_rate_pct")


def attendance_totals() -> list[Column]:
    return [
        F.sum("attended").alias("total_attended"),
        count("*").alias("total_records"),
    ]


def _submission_rate() -> Column:
    return percentage(*SUBMISSION_TOTALS).alias("submission_rate_pct")


def _zone_totals(star: Star) -> DataFrame:
    """Return each zone's `total_attended` and number of `weeks` with attendance records."""
    zone_weeks = _weekly_attendance_by(star, star.dated("fact_cg_attendance"), "zone")
    return zone_weeks.groupBy("zone").agg(
        *sum_columns("total_attended"), count("*").alias("weeks")
    )


def _mean_weekly_attendance(zone_totals: DataFrame) -> Column:
    return zone_totals.agg(
        rounded_ratio(F.sum("total_attended"), F.sum("weeks"))
    ).scalar()


def _meetings_held(star: Star) -> DataFrame:
    return star.dated("fact_cg_submission").filter(col("cancelled") == 0)


def _submission_totals(star: Star, period: list[Column]) -> DataFrame:
    """Aggregate submission totals by group and period."""
    grouped = _meetings_held(star).groupBy("cg_key", *period)
    return grouped.agg(
        F.sum("submitted").alias("submitted_count"), count("*").alias("total_events")
    )


def _monthly_attendance(star: Star) -> DataFrame:
    """Aggregate attendance and role totals by group and month. Role totals include absences."""
    return (
        star.dated("fact_cg_attendance")
        .groupBy("cg_key", *year_and_month())
        .agg(
            *attendance_totals(),
            count_if(col("user_role") == codes.VISITOR_ROLE).alias("visitor_count"),
            count_if(col("user_role") == codes.LEADER_ROLE).alias("leader_visits"),
        )
    )


def _aggregate_by_congregation(
    star: Star, group_totals: DataFrame, period: tuple[str, ...], *measures: str
) -> DataFrame:
    groups = filter_with_congregation(star["dim_cell_group"])
    return (
        group_totals.join(groups, "cg_key")
        .groupBy(congregation_label(), *period)
        .agg(*sum_columns(*measures))
    )


def _weekly_attendance_by(
    star: Star, attendance: DataFrame, *group_columns: str
) -> DataFrame:
    return (
        attendance.groupBy("cg_key", *star.year_and_week())
        .agg(*attendance_totals())
        .join(star["dim_cell_group"], "cg_key")
        .groupBy(*group_columns, *WEEK)
        .agg(*sum_columns(*ATTENDANCE_TOTALS))
    )


def _office_holder_attendance(
    star: Star, office: str, role: str, count_column: str, *member_columns: str
) -> DataFrame:
    """Count weekly attendance in the given `role` per group, for people whose `user_role` contains `office`."""
    office_holders = (
        star["dim_member"]
        .filter(col("user_role").contains(office))
        .select("member_key", *member_columns)
    )
    return (
        star.focused_on(office_holders, "member_key")
        .dated("fact_cg_attendance")
        .filter(col("user_role") == role)
        .groupBy("member_key", "cg_key", *star.year_and_week())
        .agg(F.sum("attended").alias(count_column))
        .join(office_holders, "member_key")
        .join(star["dim_cell_group"], "cg_key")
        .groupBy(*member_columns, "cg_name", "zone", *WEEK)
        .agg(*sum_columns(count_column))
        .transform(sort_by, *WEEK, "zone")
    )
