"""The ten star schema tables, with the columns and constraints expected by the reporting tool."""

from pyspark.sql.types import BooleanType, DateType

from flockhouse.schema.model import Field, Table, identifier, integer, text

DIM_DATE = Table(
    "dim_date",
    key=("date_key",),
    fixed_size=True,
    fields=(
        integer("date_key", required=True),
        Field("full_date", DateType(), required=True),
        integer("year", required=True),
        integer("quarter", required=True),
        integer("month", required=True),
        text("month_name", 20, required=True),
        integer("week_of_year", required=True),
        integer("day_of_month", required=True),
        text("day_name", 20, required=True),
        integer("day_of_week", required=True),
        text("weekend_flag", 10, required=True),
    ),
)

DIM_CONGREGATION = Table(
    "dim_congregation",
    key=("congregation_key",),
    fixed_size=True,
    fields=(
        integer("congregation_key", required=True),
        text("congregation_code", 10, required=True),
        text("congregation_label", 50, required=True),
    ),
)

DIM_MEMBER = Table(
    "dim_member",
    key=("member_key",),
    fields=(
        identifier("member_key", required=True),
        text("full_name", 200, required=True),
        text("first_name", 100, required=True),
        text("last_name", 100, required=True),
        text("gender", 7),
        text("age_group", 30),
        text("membership", 100),
        text("user_role", 50),
        Field("is_baptized", BooleanType(), required=True),
        integer("congregation_key", points_to=DIM_CONGREGATION),
        text("user_status", 100, required=True),
        text("created_at", 50, required=True),
    ),
)

DIM_CELL_GROUP = Table(
    "dim_cell_group",
    key=("cg_key",),
    fields=(
        identifier("cg_key", required=True),
        text("cg_name", 100, required=True),
        text("zone", 100),
        text("district", 100),
        text("subzone", 100),
        text("zone_leader", 200),
        identifier("leader_member_key", points_to=DIM_MEMBER),
        text("age_group", 100),
        text("frequency", 100),
        integer("cg_size", required=True),
        text("status", 20),
        integer("congregation_key", points_to=DIM_CONGREGATION),
    ),
)

FACT_CG_ATTENDANCE = Table(
    "fact_cg_attendance",
    key=("event_key", "member_key"),
    dated_by="date_key",
    fields=(
        identifier("member_key", required=True, points_to=DIM_MEMBER),
        identifier("cg_key", required=True, points_to=DIM_CELL_GROUP),
        integer("date_key", required=True, points_to=DIM_DATE),
        identifier("event_key", required=True),
        integer("attended", required=True),
        text("user_role", 20, required=True),
    ),
)

FACT_CG_SUBMISSION = Table(
    "fact_cg_submission",
    key=("event_key",),
    dated_by="date_key",
    fields=(
        identifier("cg_key", required=True, points_to=DIM_CELL_GROUP),
        integer("date_key", required=True, points_to=DIM_DATE),
        identifier("event_key", required=True),
        integer("submitted", required=True),
        integer("cancelled", required=True),
    ),
)

FACT_DECISIONS = Table(
    "fact_decisions",
    key=("decision_key",),
    fields=(
        identifier("decision_key", required=True),
        identifier("member_key", points_to=DIM_MEMBER),
        integer("date_key", required=True, points_to=DIM_DATE),
        integer("form_id", required=True),
        text("form_title", 255, required=True),
        integer("congregation_key", points_to=DIM_CONGREGATION),
        text("reason", 1000),
    ),
)

FACT_DISCIPLESHIP = Table(
    "fact_discipleship",
    key=("discipleship_key",),
    fields=(
        identifier("discipleship_key", required=True),
        identifier("member_key", points_to=DIM_MEMBER),
        integer("started_date_key", required=True, points_to=DIM_DATE),
        integer("completed_date_key", points_to=DIM_DATE),
        text("status", 50, required=True),
    ),
)

FACT_CELEBRATION_ATTENDANCE = Table(
    "fact_celebration_attendance",
    key=("checkin_key",),
    dated_by="date_key",
    fields=(
        identifier("checkin_key", required=True),
        identifier("member_key", points_to=DIM_MEMBER),
        integer("date_key", required=True, points_to=DIM_DATE),
        text("kind", 50, required=True),
        text("service_name", 1000),
        integer("congregation_key", points_to=DIM_CONGREGATION),
    ),
)

FACT_SERVING = Table(
    "fact_serving",
    key=("serving_key",),
    dated_by="date_key",
    fields=(
        identifier("serving_key", required=True),
        identifier("member_key", points_to=DIM_MEMBER),
        integer("date_key", required=True, points_to=DIM_DATE),
        text("team_name", 255, required=True),
        text("ministry", 255, required=True),
        text("position", 255, required=True),
    ),
)

DIMENSIONS = (DIM_DATE, DIM_CONGREGATION, DIM_MEMBER, DIM_CELL_GROUP)
FACTS = (
    FACT_CG_ATTENDANCE,
    FACT_CG_SUBMISSION,
    FACT_DECISIONS,
    FACT_DISCIPLESHIP,
    FACT_CELEBRATION_ATTENDANCE,
    FACT_SERVING,
)
STAR_TABLES = {table.name: table for table in (*DIMENSIONS, *FACTS)}
