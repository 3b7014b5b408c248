"""Two incremental load strategies for the attendance fact, the largest table. Cost scales with the new data.

Both are insert-only and add just the (person, meeting) keys that do not exist yet. Corrections to existing rows are
only applied by a full refresh or the attendance stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit

from flockhouse.operators.loads import (
    UNKNOWN_MONTH,
    SYNC_PARTITION,
    append_new,
    rejects_table_name,
    scan_buckets,
    sync_month,
)
from flockhouse.operators.slices import (
    checksum,
    bucket_id,
    distinct_buckets,
    filter_by_buckets,
)
from flockhouse.operators.spread import Spread
from flockhouse.operators.tables import union_by_name
from flockhouse.schema.raw import ATTENDANCE
from flockhouse.schema.star import FACT_CG_ATTENDANCE as FACT
from flockhouse.session import (
    cut_lineage,
    run_in_parallel,
    rebind_to_session,
    unsorted_write_session,
)
from flockhouse.sources.store import Draft
from flockhouse.star.meetings import (
    cell_group_meetings,
    fact_cg_attendance,
    rejected_attendance,
)
from flockhouse.star.model import Star

HIGH_WATER_MARK = "att_job_date"
LEDGER_TABLE = f"{FACT.name}_ledger"
_REJECTS_TABLE = rejects_table_name(FACT)
# Sorting uses about 130 bytes per attendance record.
LINES_PER_TASK = 500_000


def load_changed_attendance(draft: Draft, star: Star) -> None:
    """Reprocess every meeting bucket whose attendance records or meetings changed since the last load.

    Change detection uses checksums, so it also finds records with an old, empty or malformed sync date, and records
    whose meeting arrived late or was corrected. The resulting keys and rejects match those of a full refresh.
    """
    if FACT.name not in draft:
        run_in_parallel(
            star.spark,
            lambda: _load_initial(draft, star),
            lambda: draft.replace(
                _REJECTS_TABLE,
                rejected_attendance(star.raw[ATTENDANCE.name], star.meetings),
            ),
        )
    else:
        previous_ledger = draft.read(LEDGER_TABLE) if LEDGER_TABLE in draft else None
        draft.replace(LEDGER_TABLE, build_ledger(star))
        changed_buckets = cut_lineage(
            find_changed_buckets(draft.read(LEDGER_TABLE), previous_ledger)
        )
        attendance, meetings = read_attendance_and_meetings(star, changed_buckets)
        unchanged_buckets = draft.read(LEDGER_TABLE).join(
            changed_buckets, "slice", "left_anti"
        )
        retained_rejects = (
            [
                filter_by_buckets(
                    draft.read(_REJECTS_TABLE), "att_event_key", unchanged_buckets
                )
            ]
            if _REJECTS_TABLE in draft
            else []
        )
        run_in_parallel(
            star.spark,
            lambda: _load_incremental(draft, attendance, meetings, changed_buckets),
            lambda: draft.replace(
                _REJECTS_TABLE,
                union_by_name(
                    [rejected_attendance(attendance, meetings), *retained_rejects]
                ),
            ),
        )
    _advance_watermark(draft, draft.read(LEDGER_TABLE))


def load_attendance_from_watermark(draft: Draft, star: Star) -> None:
    """Load records synced since the last load, then advance the watermark. Older syncs are not read.

    The watermark date is reprocessed because its sync may have been incomplete, as are records with a null sync date.
    Use this for frequent loads between refreshes, which backfill any records missed due to an incorrect sync date.
    """
    watermark = draft.mark(FACT.name, HIGH_WATER_MARK)
    sync_date = col("att_job_date")
    attendance = read_attendance_since(star, watermark)
    buckets = distinct_buckets(attendance, "att_event_key")
    meetings = _meetings_in_buckets(star, buckets)
    retained_rejects = (
        [draft.read(_REJECTS_TABLE, sync_date < lit(watermark))]
        if _REJECTS_TABLE in draft
        else []
    )
    existing = scan_buckets(draft, FACT, buckets) if FACT.name in draft else None
    run_in_parallel(
        star.spark,
        lambda: append_new(
            draft, FACT, fact_cg_attendance(attendance, meetings), existing
        ),
        lambda: draft.replace(
            _REJECTS_TABLE,
            union_by_name(
                [rejected_attendance(attendance, meetings), *retained_rejects]
            ),
        ),
    )
    _advance_watermark(draft, attendance)


def read_attendance_since(star: Star, watermark: str | None) -> DataFrame:
    if watermark is None:
        return star.raw[ATTENDANCE.name]
    month = col(SYNC_PARTITION)
    sync_date = col("att_job_date")
    recent = star.raw.by_sync_month(ATTENDANCE.name).filter(
        (month >= watermark[:7]) | (month == UNKNOWN_MONTH)
    )
    return recent.filter((sync_date >= watermark) | sync_date.isNull()).drop(
        SYNC_PARTITION
    )


def build_ledger(star: Star) -> DataFrame:
    """Compute each meeting bucket's checksum (attendance and meetings), record count, sync months and latest sync."""
    attendance = star.raw[ATTENDANCE.name].filter(col("att_event_key").isNotNull())
    sync_stats = attendance.groupBy(bucket_id("att_event_key"), "att_job_date").agg(
        checksum(*ATTENDANCE.columns), count("*").alias("lines")
    )
    meeting_checksums = star.meetings.groupBy(bucket_id("event_key")).agg(
        checksum("event_key", col("date_key").isNull())
    )
    return (
        union_by_name(
            [
                sync_stats.withColumn(SYNC_PARTITION, sync_month("att_job_date")),
                meeting_checksums,
            ]
        )
        .groupBy("slice")
        .agg(
            checksum("digest"),
            F.sum("lines").alias("lines"),
            collect_set(SYNC_PARTITION).alias("sync_months"),
            F.max("att_job_date").alias("att_job_date"),
        )
    )


def find_changed_buckets(
    ledger: DataFrame, previous_ledger: DataFrame | None
) -> DataFrame:
    return (
        ledger
        if previous_ledger is None
        else ledger.join(previous_ledger, ["slice", "digest"], "left_anti")
    )


def read_attendance_and_meetings(
    star: Star, buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read attendance and cell-group meetings for the given materialized ledger rows, pruning other sync months."""
    months = buckets.select(explode("sync_months")).agg(collect_set("col")).first()[0]
    attendance = star.raw.by_sync_month(ATTENDANCE.name).filter(
        col(SYNC_PARTITION).isin(months)
    )
    return filter_by_buckets(
        attendance.drop(SYNC_PARTITION), "att_event_key", buckets
    ), _meetings_in_buckets(star, buckets)


def _load_initial(draft: Draft, star: Star) -> None:
    """Run the initial load. Deduplication and the join to meetings share one shuffle by meeting and one sort."""
    draft.replace(LEDGER_TABLE, build_ledger(star))
    parts = Spread.of(draft.read(LEDGER_TABLE), "lines", LINES_PER_TASK).parts(
        star.raw[ATTENDANCE.name], "att_event_key"
    )
    df = union_by_name(fact_cg_attendance(part, star.meetings) for part in parts)
    append_new(draft, FACT, rebind_to_session(unsorted_write_session(star.spark), df))


def _load_incremental(
    draft: Draft, attendance: DataFrame, meetings: DataFrame, buckets: DataFrame
) -> None:
    """Load the given ledger `buckets` incrementally. The existing-key lookup reuses the same shuffle and sort."""
    spread = Spread.of(buckets, "lines", LINES_PER_TASK)
    existing = scan_buckets(draft, FACT, buckets)
    session = unsorted_write_session(attendance.sparkSession)
    # Allow rows partitioned by meeting to be joined on (meeting, person) without another shuffle.
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    for part, existing_part in zip(
        spread.parts(attendance, "att_event_key"),
        spread.parts(existing, "event_key"),
        strict=True,
    ):
        append_new(
            draft,
            FACT,
            rebind_to_session(session, fact_cg_attendance(part, meetings)),
            existing_part,
        )


def _meetings_in_buckets(star: Star, buckets: DataFrame) -> DataFrame:
    return cell_group_meetings(
        filter_by_buckets(star.raw["raw_events"], "event_id", buckets),
        star["dim_cell_group"],
    )


def _advance_watermark(draft: Draft, processed: DataFrame) -> None:
    if (max_sync_date := processed.agg(F.max("att_job_date")).first()[0]) is not None:
        draft.set_mark(FACT.name, HIGH_WATER_MARK, max_sync_date)
