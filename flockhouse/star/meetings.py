"""Build the two cell-group fact tables: meeting submissions and attendance.

These are the only facts whose sources store dates and flags as strings, so they are the only ones that reject rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flockhouse.functions.dates import leading_date_key
from flockhouse.functions.text import parse_integer
from flockhouse.operators.ranking import RowOrdering, deduplicate_by_key
from flockhouse.operators.rejects import (
    RejectRule,
    is_valid,
    not_null_rules,
    validate_rows,
)
from flockhouse.operators.skew import skew_join
from flockhouse.operators.tables import with_column_evaluated_once
from flockhouse.schema.raw import EVENTS
from flockhouse.schema.star import FACT_CG_ATTENDANCE, FACT_CG_SUBMISSION
from flockhouse.session import cut_lineage

# For duplicate (person, meeting) records, keep the latest sync; within a sync, prefer present over absent.
ATTENDANCE_ORDERING = RowOrdering(
    greatest=("job_date", "attended"), then_smallest=("user_role",)
)


def cell_group_meetings(events: DataFrame, cell_groups: DataFrame) -> DataFrame:
    """Filter `events` to cell groups and add typed columns. `date_key` and `cancelled` are null if unparseable."""
    keyed_events = events.withColumn("cg_key", col("event_group_key"))
    meetings = skew_join(keyed_events, cell_groups, "cg_key", "left_semi")
    return with_column_evaluated_once(
        meetings, "date_key", leading_date_key("event_startdatetime")
    ).withColumns(
        {
            "event_key": col("event_id"),
            "submitted": col("event_att_committed_at").isNotNull().cast("int"),
            "cancelled": parse_integer(col("event_canceled")),
        }
    )


def fact_cg_submission(meetings: DataFrame) -> DataFrame:
    """Build one row per meeting, recording whether it was cancelled and whether its attendance was submitted."""
    return meetings.filter(is_valid(_meeting_reject_rules())).select(
        *FACT_CG_SUBMISSION.columns
    )


def rejected_meetings(meetings: DataFrame) -> DataFrame:
    """Return the source rows of meetings that fail validation, with a `reject_reason`."""
    return validate_rows(meetings, _meeting_reject_rules()).rejected.select(
        *EVENTS.columns, "reject_reason"
    )


def attendance_reject_rules() -> list[RejectRule]:
    """Return the reject rules that apply to a raw attendance record regardless of its meeting."""
    return [
        *not_null_rules("att_user_key"),
        (parse_integer(col("att_status")).isNull(), "att_status is not an integer"),
    ]


def winning_lines(attendance: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return the deduplicated attendance fact rows plus `job_date`, the sync date of the retained record.

    Deduplication runs before the join. It shuffles by person and meeting, which distributes even the largest
    meeting across tasks and limits the join input to one row per person and meeting.
    """
    valid_attendance = attendance.filter(is_valid(attendance_reject_rules())).select(
        col("att_event_key").alias("event_key"),
        col("att_user_key").alias("member_key"),
        parse_integer(col("att_status")).alias("attended"),
        col("att_user_role").alias("user_role"),
        col("att_job_date").alias("job_date"),
    )
    return (
        deduplicate_by_key(
            valid_attendance, FACT_CG_ATTENDANCE.key, ATTENDANCE_ORDERING
        )
        .join(meetings.filter(is_valid([_invalid_date_rule()])), "event_key")
        .select(*FACT_CG_ATTENDANCE.columns, "job_date")
    )


def fact_cg_attendance(attendance: DataFrame, meetings: DataFrame) -> DataFrame:
    """Build one row per person and meeting, including absences. Group and date come from `meetings`."""
    return winning_lines(attendance, meetings).drop("job_date")


def undated_meetings(meetings: DataFrame) -> DataFrame:
    """Return the keys of meetings with no valid date, materialized so Spark can decide whether to broadcast them."""
    is_undated, _ = _invalid_date_rule()
    return cut_lineage(meetings.filter(is_undated).select("event_key").distinct())


def rejected_attendance(
    attendance: DataFrame, meetings: DataFrame, undated_keys: DataFrame | None = None
) -> DataFrame:
    """Return the cell-group attendance records that fail validation, with a `reject_reason`.

    Invalid records are rare, so a single pass prefilters the candidates before the join to all meetings.

    Args:
        undated_keys: The result of `undated_meetings`, if already computed.
    """
    if undated_keys is None:
        undated_keys = undated_meetings(meetings)
    keyed_attendance = attendance.withColumn("event_key", col("att_event_key"))
    flagged = skew_join(
        keyed_attendance,
        undated_keys.withColumn("is_undated", lit(True)),
        "event_key",
        "left",
    )
    candidates = flagged.filter(
        col("is_undated") | ~is_valid(attendance_reject_rules())
    )
    rejected = validate_rows(
        candidates.join(meetings, "event_key"),
        [*attendance_reject_rules(), _invalid_date_rule()],
    ).rejected
    return rejected.select(*attendance.columns, "reject_reason")


def _invalid_date_rule() -> RejectRule:
    return col("date_key").isNull(), "event_startdatetime is not a date"


def _meeting_reject_rules() -> list[RejectRule]:
    return [
        _invalid_date_rule(),
        (col("cancelled").isNull(), "event_canceled is not an integer"),
    ]
