"""Schemas for the twelve raw extracts, with the columns and constraints declared by the source system."""

from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from flockhouse.schema.model import Field, Table, identifier, integer, text

USERS = Table(
    "raw_users",
    key=("user_id",),
    fields=(
        identifier("user_id", required=True),
        text("user_anniversary", 100),
        text("user_birthdate", 100, text_format="date"),
        text("user_child", 100, required=True),
        text("user_first_name", 100, required=True),
        text("user_last_name", 100, required=True),
        text("user_gender", 7),
        text("user_given_name", 50),
        text("user_medical_notes", 1000),
        text("user_membership", 100),
        text("user_name", 50, required=True),
        text("user_nickname", 50),
        text("user_status", 100, required=True),
        text("user_link", 200, required=True),
        text("user_created_at", 50, required=True),
        text("user_role", 50),
        text("user_work_title", 500),
        text("user_industry", 50),
        text("user_baptized", 10),
        text("user_baptism_date", 20),
    ),
)

GROUPS = Table(
    "raw_groups",
    key=("grp_id",),
    fields=(
        identifier("grp_id", required=True),
        text("grp_name", 100, required=True),
        integer("grp_type_key", required=True),
        text("grp_link", 500, required=True),
        identifier("grp_location"),
        text("grp_contact_email", 100),
        identifier("grp_leader_user_key", points_to=USERS),
        text("grp_tag_zone", 100, required=True),
        text("grp_tag_congregation", 100),
        text("grp_tag_age_group", 100),
        text("grp_tag_freq", 100),
        text("grp_tag_ministry", 100),
        integer("grp_size", required=True),
        text("grp_status", 20),
        text("grp_zone_leader", 200),
        text("grp_tag_district", 100),
        text("grp_tag_subzone", 100, required=True),
        text("grp_location_type_preference", 20),
    ),
)

GROUP_MEMBERSHIP = Table(
    "raw_group_membership",
    key=("member_id",),
    fields=(
        identifier("member_id", required=True),
        Field("member_joined_date", TimestampType(), required=True),
        text("member_role", 20, required=True),
        identifier("member_grp_key", points_to=GROUPS),
        identifier("member_user_key", points_to=USERS),
        text("member_user_link", 500, required=True),
        text("member_grp_link", 500, required=True),
    ),
)

EVENTS = Table(
    "raw_events",
    key=("event_id",),
    fields=(
        identifier("event_id", required=True),
        text("event_name", 200, required=True),
        identifier("event_group_key", points_to=GROUPS),
        identifier("event_location_key"),
        text("event_startdatetime", 30, required=True, text_format="date"),
        text("event_canceled", 20, required=True, text_format="integer"),
        text("event_canceled_at", 100),
        text("event_enddatetime", 100, required=True),
        text("event_reminders_sent", 20, required=True),
        text("event_reminders_sent_at", 20),
        text("event_description", 4000),
        text("event_att_committed_at", 30),
        identifier("event_job_key"),
        text("event_location_type_preference", 20),
    ),
)

ATTENDANCE = Table(
    "raw_attendance",
    key=("att_event_key", "att_user_key"),
    synced_by="att_job_date",
    fields=(
        identifier("att_event_key", points_to=EVENTS),
        identifier("att_group_key", points_to=GROUPS),
        identifier("att_user_key", points_to=USERS),
        text("att_user_role", 20, required=True),
        text("att_status", 20, required=True, text_format="integer"),
        text("att_job_date", 50),
    ),
)

CHECKIN_EVENTS = Table(
    "raw_checkin_events",
    key=("ce_id",),
    fields=(
        identifier("ce_id", required=True),
        text("ce_name", 1000, required=True),
        text("ce_frequency", 50, required=True),
        text("ce_archived_at", 200),
    ),
)

CHECKIN_ATTENDANCE = Table(
    "raw_checkin_attendance",
    key=("ca_id",),
    fields=(
        identifier("ca_id", required=True),
        Field("ca_checked_out_at", TimestampNTZType()),
        Field("ca_confirmed_at", TimestampNTZType()),
        text("ca_first_name", 200, required=True),
        text("ca_last_name", 200, required=True),
        text("ca_kind", 50, required=True),
        integer("ca_number", required=True),
        identifier("ca_user_key", points_to=USERS),
        identifier("ca_eventperiod_key", required=True),
        identifier("ca_ce_key", points_to=CHECKIN_EVENTS),
        identifier("ca_checked_in_by_user_key"),
        identifier("ca_checked_out_by_user_key"),
        Field("ca_created_at", TimestampType(), required=True),
    ),
)

NEW_DECISIONS = Table(
    "raw_new_decisions",
    key=("nd_id",),
    fields=(
        identifier("nd_id", required=True),
        identifier("nd_user_key", points_to=USERS),
        text("nd_user_name", 255, required=True),
        integer("nd_form_submitted", required=True),
        text("nd_form_title", 255, required=True),
        Field("nd_submitted_at", DateType(), required=True),
        text("nd_reason", 1000, required=True),
    ),
)

DISCIPLESHIP_COMPLETION = Table(
    "raw_discipleship_completion",
    key=("dc_id",),
    fields=(
        identifier("dc_id", required=True),
        identifier("dc_user_key", points_to=USERS),
        text("dc_user_name", 255, required=True),
        Field("dc_started_at", DateType(), required=True),
        text("dc_workflow_completion", 50, required=True),
        Field("dc_completed_at", DateType()),
    ),
)

SERVING_TEAMS_MEMBERSHIP = Table(
    "raw_serving_teams_membership",
    key=("stm_id",),
    fields=(
        identifier("stm_id", required=True),
        identifier("stm_user_key", points_to=USERS),
        identifier("stm_team_key"),
        text("stm_user_name", 255, required=True),
    ),
)

SERVING_ATTENDANCE = Table(
    "raw_serving_attendance",
    key=("sa_id",),
    fields=(
        identifier("sa_id", required=True),
        identifier("sa_plan", required=True),
        identifier("sa_user_key", points_to=USERS),
        identifier("sa_team_key"),
        text("sa_user_name", 255, required=True),
        text("sa_team_name", 255, required=True),
        text("sa_service_type", 255, required=True),
        text("sa_position", 255, required=True),
        Field("sa_service_date", DateType(), required=True),
    ),
)

API_JSON = Table(
    "raw_api_json",
    key=("pj_no",),
    fields=(
        identifier("pj_no", required=True),
        Field("pj_datetime", TimestampNTZType(), required=True),
        Field("pj_json", StringType(), required=True),
        text("pj_curl_link", 1000),
        identifier("pj_job_id"),
        identifier("pj_run_key"),
        integer("pj_part"),
        text("pj_hash_status", 10),
    ),
)

RAW_TABLES = {
    table.name: table
    for table in (
        USERS,
        GROUPS,
        GROUP_MEMBERSHIP,
        EVENTS,
        ATTENDANCE,
        CHECKIN_EVENTS,
        CHECKIN_ATTENDANCE,
        NEW_DECISIONS,
        DISCIPLESHIP_COMPLETION,
        SERVING_TEAMS_MEMBERSHIP,
        SERVING_ATTENDANCE,
        API_JSON,
    )
}
