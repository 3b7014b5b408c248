"""Build the fact tables for decisions, discipleship, check-ins and shifts.

Each uses its source id as its primary key. Rows with unknown members or dates outside the date dimension are kept
so that the validation queries can count them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flockhouse.conventions import Conventions
from flockhouse.functions.congregations import congregation_key_from_service
from flockhouse.functions.dates import date_key, local_date
from flockhouse.operators.skew import skew_join
from flockhouse.operators.tables import map_to_table
from flockhouse.schema.star import (
    FACT_CELEBRATION_ATTENDANCE,
    FACT_DECISIONS,
    FACT_DISCIPLESHIP,
    FACT_SERVING,
)


def fact_decisions(forms: DataFrame, members: DataFrame) -> DataFrame:
    """Build one row per faith-decision form, looking up the person's congregation in `members`."""
    congregations = members.select(
        col("member_key").alias("nd_user_key"), "congregation_key"
    )
    renames = {
        "nd_id": "decision_key",
        "nd_user_key": "member_key",
        "nd_form_submitted": "form_id",
        "nd_form_title": "form_title",
        "nd_reason": "reason",
    }
    derived = {"date_key": date_key("nd_submitted_at")}
    return map_to_table(
        skew_join(forms, congregations, "nd_user_key", "left"),
        FACT_DECISIONS,
        renames,
        derived,
    )


def fact_discipleship(enrolments: DataFrame) -> DataFrame:
    """Build one row per enrolment in the discipleship course."""
    renames = {
        "dc_id": "discipleship_key",
        "dc_user_key": "member_key",
        "dc_workflow_completion": "status",
    }
    derived = {
        "started_date_key": date_key("dc_started_at"),
        "completed_date_key": date_key("dc_completed_at"),
    }
    return map_to_table(enrolments, FACT_DISCIPLESHIP, renames, derived)


def fact_celebration_attendance(
    checkins: DataFrame, services: DataFrame, conventions: Conventions
) -> DataFrame:
    """Build one row per check-in at a known service. The congregation comes from the service, not the person."""
    classified_services = services.withColumn(
        "congregation_key", congregation_key_from_service(col("ce_name"))
    )
    matched_checkins = checkins.join(
        classified_services, col("ca_ce_key") == col("ce_id")
    )
    renames = {
        "ca_id": "checkin_key",
        "ca_user_key": "member_key",
        "ca_kind": "kind",
        "ce_name": "service_name",
    }
    derived = {"date_key": date_key(local_date("ca_created_at", conventions.time_zone))}
    return map_to_table(matched_checkins, FACT_CELEBRATION_ATTENDANCE, renames, derived)


def fact_serving(shifts: DataFrame) -> DataFrame:
    """Build one row per volunteer shift, using the team name and ministry recorded on the shift."""
    renames = {
        "sa_id": "serving_key",
        "sa_user_key": "member_key",
        "sa_team_name": "team_name",
        "sa_service_type": "ministry",
        "sa_position": "position",
    }
    return map_to_table(
        shifts, FACT_SERVING, renames, derived={"date_key": date_key("sa_service_date")}
    )
