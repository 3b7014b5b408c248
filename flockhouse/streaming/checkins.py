"""Streaming ingestion of check-ins.

Kiosks can be offline for months, so neither job has a watermark: a late check-in is counted under its event date.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from flockhouse.conventions import DEFAULT_CONVENTIONS, Conventions
from flockhouse.functions.dates import (
    date_key,
    year_from_key,
    local_date,
    year_and_week,
)
from flockhouse.operators.loads import append_new, key_range_filter, upsert
from flockhouse.operators.slices import distinct_buckets, filter_by_buckets
from flockhouse.reports.celebration import counts_by_kind
from flockhouse.schema.model import Field, Table, integer
from flockhouse.schema.raw import CHECKIN_ATTENDANCE, CHECKIN_EVENTS
from flockhouse.schema.star import FACT_CELEBRATION_ATTENDANCE
from flockhouse.session import cut_lineage, clone_session_with_config
from flockhouse.sources.store import Draft, TableStore
from flockhouse.star.facts import fact_celebration_attendance
from flockhouse.streaming.deliveries import Landing, start_streaming_load

# Kept low: each state partition writes a file per micro-batch, and the weekly state is only a few thousand rows.
STATE_PARTITIONS = 8

WEEKLY_CHECKINS = Table(
    "weekly_checkins",
    key=("ce_id", "year", "week_of_year"),
    fields=(
        *CHECKIN_EVENTS.pick("ce_id"),
        *FACT_CELEBRATION_ATTENDANCE.pick("service_name"),
        integer("year", required=True),
        integer("week_of_year", required=True),
        Field("regular_count", LongType(), required=True),
        Field("guest_count", LongType(), required=True),
        Field("volunteer_count", LongType(), required=True),
        Field("total_checkins", LongType(), required=True),
    ),
)


def stream_checkin_fact(
    landing: Landing,
    services: DataFrame,
    target: TableStore,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> StreamingQuery:
    """Append incoming check-ins to the fact table. Existing IDs are skipped, so redelivered files are safe."""
    fact_table = FACT_CELEBRATION_ATTENDANCE

    def load_batch(draft: Draft, checkins: DataFrame) -> None:
        incoming = fact_celebration_attendance(
            checkins, services, conventions
        ).dropDuplicates(list(fact_table.key))
        stored = draft.read(
            fact_table.name, key_range_filter(checkins, "ca_id", "checkin_key")
        )
        append_new(
            draft,
            fact_table,
            incoming,
            among=filter_by_buckets(
                stored, "checkin_key", distinct_buckets(checkins, "ca_id")
            ),
        )

    return start_streaming_load(
        fact_table,
        landing.read(target.spark, CHECKIN_ATTENDANCE),
        load_batch,
        landing,
        target,
    )


def stream_weekly_checkins(
    landing: Landing,
    services: DataFrame,
    target: TableStore,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> StreamingQuery:
    """Maintain check-in counts per service and week. Each check-in must be delivered exactly once.

    The state holds four counts per service and calendar week, regardless of the number of check-ins.
    """
    session = clone_session_with_config(
        target.spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
    )
    running_counts = (
        landing.read(session, CHECKIN_ATTENDANCE)
        .select(
            col("ca_ce_key").alias("ce_id"),
            col("ca_kind").alias("kind"),
            date_key(local_date("ca_created_at", conventions.time_zone)).alias(
                "date_key"
            ),
        )
        .filter(year_from_key().between(conventions.first_year, conventions.last_year))
        .join(services, "ce_id", "left_semi")
        .groupBy("ce_id", *year_and_week(conventions.iso_week_years))
        .agg(*counts_by_kind())
    )
    service_names = services.select("ce_id", col("ce_name").alias("service_name"))

    def load_batch(draft: Draft, updated_counts: DataFrame) -> None:
        # Materialize first, because a join may stop reading early and leave the aggregation state uncommitted.
        upsert(
            draft,
            WEEKLY_CHECKINS,
            service_names.join(cut_lineage(updated_counts), "ce_id"),
        )

    return start_streaming_load(
        WEEKLY_CHECKINS, running_counts, load_batch, landing, target
    )
