"""Member engagement profiles and the follow-up funnel for faith decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from flockhouse import codes
from flockhouse.functions.congregations import congregation_label
from flockhouse.functions.dates import (
    add_months,
    date_from_key,
    to_date_key,
    year_from_key,
)
from flockhouse.insights import activity
from flockhouse.operators.tables import union_by_name
from flockhouse.reports.common import completed_courses
from flockhouse.reports.membership import LOST_SHEEP_MONTHS
from flockhouse.star.model import Star

PROFILE_MONTHS = 12
_ACTIVITY_COUNTS = {
    "cg_meetings": activity.CELL_GROUP,
    "checkins": activity.CHECKIN,
    "shifts": activity.SHIFT,
}


def member_engagement_profile(star: Star) -> DataFrame:
    """Return one row per member with past-year activity counts, milestones and a pastoral follow-up flag.

    The five fact tables are unioned and aggregated by member in one pass, so only one join is needed.
    """

    def is_recent(months: int, kind: int) -> Column:
        return (col("kind") == kind) & (
            col("date_key") >= to_date_key(add_months(star.as_of, -months))
        )

    history_df = union_by_name(
        [
            activity.get_activities(star),
            star.dated("fact_decisions", until=star.as_of).select(
                "member_key", col("date_key").alias("decided")
            ),
            completed_courses(star, until=star.as_of).select(
                "member_key", "completed_date_key"
            ),
        ]
    )
    member_stats_df = history_df.groupBy("member_key").agg(
        *(
            count_if(is_recent(PROFILE_MONTHS, kind)).alias(name)
            for name, kind in _ACTIVITY_COUNTS.items()
        ),
        F.max("date_key").alias("last_seen"),
        F.min("decided").alias("first_decision"),
        F.max("completed_date_key").alias("completed"),
        F.max(
            when(is_recent(LOST_SHEEP_MONTHS, activity.CELL_GROUP), col("date_key"))
        ).alias("recent_meeting"),
    )
    is_church_member = (col("user_status") == codes.ACTIVE) & col(
        "membership"
    ).eqNullSafe(codes.CHURCH_MEMBER)
    return (
        star["dim_member"]
        .join(member_stats_df, "member_key", "left")
        .fillna(0, list(_ACTIVITY_COUNTS))
        .select(
            "member_key",
            "full_name",
            congregation_label(),
            *_ACTIVITY_COUNTS,
            date_from_key("last_seen").alias("last_seen"),
            date_from_key("first_decision").alias("first_decision"),
            col("completed").isNotNull().alias("discipleship_completed"),
            (is_church_member & col("recent_meeting").isNull()).alias("is_lost_sheep"),
        )
    )


def decision_followup_funnel(star: Star) -> DataFrame:
    """Count people by first-decision year at each funnel stage: decided, started the course, completed it, served."""

    def aggregate_by_member(fact_table: str, agg_expr: Column) -> DataFrame:
        return (
            star.dated(fact_table, until=star.as_of)
            .dropna(subset="member_key")
            .groupBy("member_key")
            .agg(agg_expr)
        )

    first_decisions_df = aggregate_by_member(
        "fact_decisions", F.min("date_key").alias("decided_on")
    )
    last_shifts_df = aggregate_by_member(
        "fact_serving", F.max("date_key").alias("last_shift_on")
    )
    start_key = col("started_date_key")
    completion_key = col("completed_date_key")
    is_completed = (col("status") == codes.COMPLETED) & completion_key.between(
        start_key, to_date_key(star.as_of)
    )
    # Pre-aggregate to one row per member and start date to limit join fan-out from repeat enrolments.
    enrolments_df = (
        star.dated("fact_discipleship", until=star.as_of, key="started_date_key")
        .groupBy("member_key", start_key)
        .agg(F.min(when(is_completed, completion_key)).alias("completed_on"))
    )
    started_since_decision = start_key >= col("decided_on")
    return (
        first_decisions_df.join(enrolments_df, "member_key", "left")
        .groupBy("member_key", "decided_on")
        .agg(
            bool_or(started_since_decision).alias("has_started"),
            F.min(when(started_since_decision, col("completed_on"))).alias(
                "completed_on"
            ),
        )
        .join(last_shifts_df, "member_key", "left")
        .groupBy(year_from_key("decided_on").alias("decision_year"))
        .agg(
            count("*").alias("decided"),
            count_if("has_started").alias("started"),
            count("completed_on").alias("completed"),
            count_if(col("last_shift_on") >= col("completed_on")).alias("served"),
        )
    )
