"""Post-refresh data quality checks that validate the star schema against the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc,
    greatest,
    lit,
    when,
)

from flockhouse import codes
from flockhouse.functions.congregations import congregation_label
from flockhouse.functions.measures import sum_columns, sum_or_zero
from flockhouse.operators.orphans import count_orphans
from flockhouse.operators.rejects import is_valid
from flockhouse.operators.slices import bucket_id
from flockhouse.operators.spread import Spread
from flockhouse.operators.tables import count_rows, union_by_name
from flockhouse.reports.common import active_people
from flockhouse.schema import star as tables
from flockhouse.session import cut_lineage
from flockhouse.sources.store import Draft
from flockhouse.star.attendance_loads import (
    LEDGER_TABLE,
    LINES_PER_TASK,
    find_changed_buckets,
    read_attendance_and_meetings,
)
from flockhouse.star.meetings import attendance_reject_rules
from flockhouse.star.model import Star

RAW_ATTENDANCE_LABEL = "raw CG attendance records"
RECONCILIATION_TABLE = "attendance_accounts"

CHECKED_FOREIGN_KEYS = {
    tables.FACT_CG_ATTENDANCE: ("date_key", "member_key", "cg_key"),
    tables.FACT_DECISIONS: ("member_key",),
    tables.FACT_CELEBRATION_ATTENDANCE: ("member_key",),
    tables.FACT_SERVING: ("member_key",),
}


def validate_row_counts(star: Star) -> DataFrame:
    """Return row counts for six raw tables, each followed by the star table derived from it.

    Each pair should match, except that the check-in fact table excludes check-ins without a known service.
    """
    raw = star.raw
    tables_by_label = {
        "raw_users": raw["raw_users"],
        "dim_member": star["dim_member"],
        "raw_groups (CG)": raw["raw_groups"].filter(
            col("grp_type_key") == codes.CELL_GROUP_TYPE
        ),
        "dim_cell_group": star["dim_cell_group"],
        "raw_new_decisions": raw["raw_new_decisions"],
        "fact_decisions": star["fact_decisions"],
        "raw_discipleship_completion": raw["raw_discipleship_completion"],
        "fact_discipleship": star["fact_discipleship"],
        "raw_checkin_attendance": raw["raw_checkin_attendance"],
        "fact_celebration_attendance": star["fact_celebration_attendance"],
        "raw_serving_attendance": raw["raw_serving_attendance"],
        "fact_serving": star["fact_serving"],
    }
    return count_rows(tables_by_label, "source")


def validate_orphans(star: Star) -> DataFrame:
    """Count orphaned rows for each checked foreign key. Null member keys are not counted as orphans."""
    foreign_keys = [
        (fact, field)
        for fact, keys in CHECKED_FOREIGN_KEYS.items()
        for field in fact.pick(*keys)
    ]
    return count_orphans(star, foreign_keys).select(
        concat("table_name", lit(": missing "), "column_name").alias("check_name"),
        col("orphans").alias("orphan_count"),
    )


def validate_congregation_distribution(star: Star) -> DataFrame:
    """Count active people per congregation, largest first. A high count for null indicates untagged groups."""
    counts = (
        active_people(star)
        .groupBy(congregation_label())
        .agg(count("*").alias("member_count"))
    )
    return counts.orderBy(desc("member_count"), asc_nulls_last("congregation_label"))


def validate_attendance_reconciliation(
    star: Star, bucket_counts: DataFrame | None = None
) -> DataFrame:
    """Reconcile the raw cell group attendance count with the loaded, rejected and superseded counts.

    The last two come from the raw layer alone, so the four counts balance only if the fact table is complete.

    Args:
        bucket_counts: Precomputed `reconciliation_counts` for the entire raw layer, if available.
    """
    if bucket_counts is None:
        bucket_counts = reconciliation_counts(star.raw["raw_attendance"], star.meetings)
    raw_counts = bucket_counts.agg(
        sum_or_zero("lines").alias(RAW_ATTENDANCE_LABEL),
        *sum_columns("rejected", "superseded"),
    )
    fact_counts = count_rows(
        {"fact_cg_attendance": star["fact_cg_attendance"]}, "source"
    )
    return raw_counts.unpivot([], None, "source", "row_count").unionByName(fact_counts)


def reconciliation_counts(attendance: DataFrame, meetings: DataFrame) -> DataFrame:
    """Count total (`lines`), `rejected` and `superseded` raw attendance records per meeting bucket (`slice`)."""
    is_usable = is_valid(attendance_reject_rules())
    has_date = col("date_key").isNotNull()
    return (
        attendance.groupBy(col("att_event_key").alias("event_key"), "att_user_key")
        .agg(count("*").alias("lines"), count_if(is_usable).alias("usable"))
        .join(meetings, "event_key")
        .groupBy(bucket_id("event_key"))
        .agg(
            *sum_columns("lines"),
            sum_or_zero(
                col("lines") - when(has_date, col("usable")).otherwise(0)
            ).alias("rejected"),
            sum_or_zero(when(has_date, greatest(col("usable") - 1, lit(0)))).alias(
                "superseded"
            ),
        )
    )


def update_reconciliation_counts(draft: Draft, star: Star) -> DataFrame:
    """Write and return `reconciliation_counts`, recomputing only the buckets that changed in the draft's ledger."""
    digests = draft.read(LEDGER_TABLE).select("slice", "digest")
    if RECONCILIATION_TABLE in draft:
        changed = cut_lineage(
            find_changed_buckets(
                draft.read(LEDGER_TABLE), draft.read(RECONCILIATION_TABLE)
            )
        )
        unchanged_counts = (
            draft.read(RECONCILIATION_TABLE)
            .join(changed, "slice", "left_anti")
            .drop("digest")
        )
        bucket_counts = _reconciliation_counts_for_buckets(
            *read_attendance_and_meetings(star, changed), changed
        ).unionByName(unchanged_counts)
    else:
        bucket_counts = _reconciliation_counts_for_buckets(
            star.raw["raw_attendance"], star.meetings, draft.read(LEDGER_TABLE)
        )
    draft.replace(RECONCILIATION_TABLE, digests.join(bucket_counts, "slice", "left"))
    return draft.read(RECONCILIATION_TABLE)


def _reconciliation_counts_for_buckets(
    attendance: DataFrame, meetings: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Compute `reconciliation_counts` for the given ledger `buckets`. The aggregation and join share one shuffle."""
    # Aggregation holds several copies of a record, so each task gets fewer records than it would for a plain sort.
    partitioning = Spread.of(buckets, "lines", LINES_PER_TASK // 2)
    return union_by_name(
        reconciliation_counts(part, meetings)
        for part in partitioning.parts(attendance, "att_event_key")
    )


def count_unreconciled_records(reconciliation: DataFrame) -> int:
    """Count unreconciled raw records. The result is negative if the fact table has rows deleted from the source."""
    counts = dict(reconciliation.select("source", "row_count").collect())
    return counts.pop(RAW_ATTENDANCE_LABEL) - sum(counts.values())


VALIDATIONS = (
    validate_row_counts,
    validate_orphans,
    validate_congregation_distribution,
    validate_attendance_reconciliation,
)
