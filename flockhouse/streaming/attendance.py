"""Streaming ingestion of attendance records and their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from flockhouse.operators.loads import (
    create_if_missing,
    rejects_table_name,
    scan_buckets,
    upsert,
)
from flockhouse.operators.slices import checksum, distinct_buckets, filter_by_buckets
from flockhouse.operators.tables import union_by_name
from flockhouse.schema.model import Table, text
from flockhouse.schema.raw import ATTENDANCE
from flockhouse.schema.star import FACT_CG_ATTENDANCE
from flockhouse.session import cut_lineage, run_in_parallel, small_task_session
from flockhouse.sources.store import Draft, TableStore
from flockhouse.star.dimensions import dim_cell_group
from flockhouse.star.meetings import (
    ATTENDANCE_ORDERING,
    cell_group_meetings,
    rejected_attendance,
    undated_meetings,
    winning_lines,
)
from flockhouse.star.model import Star
from flockhouse.streaming.deliveries import Landing, start_streaming_load

# The attendance fact table plus each row's sync date, used to decide whether an incoming record supersedes it.
LIVE_ATTENDANCE = Table(
    "live_cg_attendance",
    key=FACT_CG_ATTENDANCE.key,
    dated_by="date_key",
    fields=(*FACT_CG_ATTENDANCE.fields, text("job_date", 50)),
)
# Early-arriving records whose meeting, or its group, is not known yet.
PENDING_TABLE = f"{LIVE_ATTENDANCE.name}_waiting"
_REJECTS_TABLE = rejects_table_name(LIVE_ATTENDANCE)
_MEETINGS_CHECKSUM_MARKER = "meetings_digest"
# Skew threshold: a meeting with more rows than this, incoming plus stored, is spread over several tasks.
CROWDED_MEETING = 200_000


def stream_attendance(
    landing: Landing, events: DataFrame, groups: DataFrame, target: TableStore
) -> StreamingQuery:
    """Upsert incoming attendance records into the live fact table and store the deduplicated rejects.

    A record replaces the stored one only if it ranks higher, so out-of-order and duplicate deliveries do not affect
    either table. The stored tables are the only state. Meetings and groups are read at startup. A record that arrives
    before its meeting is held in the pending table. If the meetings have changed, the pending and rejected records are
    reprocessed at the next startup.
    """
    target = TableStore(small_task_session(target.spark), target.root)
    # Allow rows partitioned by meeting to be joined on meeting and member without another shuffle.
    target.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    meetings = cell_group_meetings(events, dim_cell_group(groups)).select(
        "event_key", "cg_key", "date_key"
    )
    known_events = events.join(
        groups, col("event_group_key") == col("grp_id"), "left_semi"
    ).select("event_id")
    meetings, known_events = cut_lineage(meetings), cut_lineage(
        known_events.toDF("att_event_key")
    )
    undated = undated_meetings(meetings)

    def load_batch(draft: Draft, attendance: DataFrame) -> None:
        attendance = attendance.filter(col("att_event_key").isNotNull())
        # Each use of a micro-batch rereads all its columns, so steps that need only meeting keys use these counts.
        meeting_counts = cut_lineage(attendance.groupBy("att_event_key").count())
        buckets = distinct_buckets(meeting_counts, "att_event_key")
        pruned_meetings = filter_by_buckets(meetings, "event_key", buckets)
        stored = scan_buckets(draft, LIVE_ATTENDANCE, buckets)
        flagged_meetings = _skewed_or_unknown_meetings(
            meeting_counts,
            stored,
            filter_by_buckets(known_events, "att_event_key", buckets),
        )

        def upsert_attendance() -> None:
            upsert(
                draft,
                LIVE_ATTENDANCE,
                _deduplicate_for_upsert(attendance, pruned_meetings, flagged_meetings),
                ATTENDANCE_ORDERING.prefers,
                stored,
            )

        def append_distinct(name: str, df: DataFrame) -> None:
            stored = (
                filter_by_buckets(draft.read(name), "att_event_key", buckets)
                if name in draft
                else df.limit(0)
            )
            draft.append(name, df.distinct().subtract(stored))

        run_in_parallel(
            target.spark,
            upsert_attendance,
            lambda: append_distinct(
                _REJECTS_TABLE,
                rejected_attendance(attendance, pruned_meetings, undated),
            ),
            lambda: append_distinct(
                PENDING_TABLE, _early_arriving_records(attendance, flagged_meetings)
            ),
        )

    draft = target.draft()
    reference_data = union_by_name([meetings, known_events])
    meetings_checksum = str(
        reference_data.agg(checksum(*reference_data.columns)).first()[0]
    )
    if draft.mark(LIVE_ATTENDANCE.name, _MEETINGS_CHECKSUM_MARKER) != meetings_checksum:
        create_if_missing(draft, LIVE_ATTENDANCE)
        if retry_dfs := [
            draft.read(name).select(*ATTENDANCE.columns)
            for name in (PENDING_TABLE, _REJECTS_TABLE)
            if name in draft
        ]:
            draft.leave_out(PENDING_TABLE, _REJECTS_TABLE)
            load_batch(draft, union_by_name(retry_dfs))
        draft.set_mark(
            LIVE_ATTENDANCE.name, _MEETINGS_CHECKSUM_MARKER, meetings_checksum
        )
        draft.publish()
    return start_streaming_load(
        LIVE_ATTENDANCE,
        landing.read(target.spark, ATTENDANCE),
        load_batch,
        landing,
        target,
    )


def with_live_attendance(star: Star, live_store: TableStore) -> Star:
    """Return a star that uses streamed attendance, including corrections, instead of the nightly batch load."""
    return star.replacing(
        fact_cg_attendance=live_store.latest()
        .scan(LIVE_ATTENDANCE.name)
        .drop("job_date")
    )


def _skewed_or_unknown_meetings(
    meeting_counts: DataFrame, stored: DataFrame, known_events: DataFrame
) -> DataFrame:
    """Return meetings flagged `is_crowded` or `is_unknown`, materialized so Spark can size them for a broadcast."""
    return cut_lineage(
        meeting_counts.union(stored.select("event_key", lit(1)))
        .groupBy("att_event_key")
        .agg((F.sum("count") > CROWDED_MEETING).alias("is_crowded"))
        .join(known_events.withColumn("is_known", lit(True)), "att_event_key", "left")
        .select(
            "att_event_key", "is_crowded", col("is_known").isNull().alias("is_unknown")
        )
        .filter(col("is_crowded") | col("is_unknown"))
    )


def _deduplicate_for_upsert(
    attendance: DataFrame, meetings: DataFrame, flagged_meetings: DataFrame
) -> DataFrame:
    """Apply `winning_lines`, with the result partitioned for the upsert join against stored rows.

    Unless a meeting is skewed, one shuffle by meeting covers the ranking, the meetings join and the upsert join.
    """
    if flagged_meetings.filter("is_crowded").isEmpty():
        return winning_lines(attendance.repartition("att_event_key"), meetings)
    return winning_lines(attendance, meetings).repartition(*LIVE_ATTENDANCE.key)


def _early_arriving_records(
    attendance: DataFrame, flagged_meetings: DataFrame
) -> DataFrame:
    """Return the attendance records whose meeting is not known yet."""
    return attendance.join(
        flagged_meetings.filter("is_unknown"), "att_event_key", "left_semi"
    )
