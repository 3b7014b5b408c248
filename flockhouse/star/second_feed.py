"""Merge one congregation's supplementary feed into the fact tables without double counting.

The feed arrives as API records, more than half of which duplicate the primary tables. Primary rows take precedence.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, trim

from flockhouse.codes import MARKED_ABSENT, MARKED_PRESENT
from flockhouse.functions.dates import date_key
from flockhouse.operators.loads import rejects_table_name, replace_all
from flockhouse.operators.ranking import RowOrdering, deduplicate_by_key
from flockhouse.operators.rejects import ValidationResult, not_null_rules, validate_rows
from flockhouse.operators.skew import skew_join
from flockhouse.operators.tables import union_by_name
from flockhouse.schema.model import Table, identifier, text
from flockhouse.schema.star import FACT_CG_ATTENDANCE, FACT_SERVING
from flockhouse.session import run_in_parallel
from flockhouse.sources import api_records
from flockhouse.sources.store import Release, TableStore
from flockhouse.star.model import Star

PRIMARY = "primary"
SUPPLEMENTARY = "supplementary"
_SOURCE_FIELD = text("source", 20, required=True)

MERGED_ATTENDANCE = Table(
    "merged_cg_attendance",
    key=FACT_CG_ATTENDANCE.key,
    dated_by="date_key",
    fields=(*FACT_CG_ATTENDANCE.fields, _SOURCE_FIELD),
)
MERGED_SHIFTS = Table(
    "merged_serving",
    key=("source", "source_id"),
    dated_by="date_key",
    fields=(
        _SOURCE_FIELD,
        identifier("source_id", required=True),
        *FACT_SERVING.pick("member_key", "date_key", "team_name"),
        text("ministry", 255),
        text("position", 255),
    ),
)

# Fact table definitions after the merge. The feed assigns its own shift IDs, so the serving key includes `source`.
FACTS_WITH_FEED = {
    FACT_CG_ATTENDANCE.name: replace(
        FACT_CG_ATTENDANCE, fields=MERGED_ATTENDANCE.fields
    ),
    FACT_SERVING.name: replace(
        FACT_SERVING,
        key=("serving_key", "source"),
        fields=(*FACT_SERVING.fields, _SOURCE_FIELD),
    ),
}


def feed_attendance(responses: DataFrame, submissions: DataFrame) -> ValidationResult:
    """Return the latest valid feed record per member and meeting in the attendance fact schema, plus the rejects."""
    records = api_records.extract_records_by_type(
        responses, [api_records.FEED_ATTENDANCE]
    )
    feed = records.select(
        *api_records.LINEAGE_COLUMNS, "person_id", "event_id", "role", "status"
    )
    valid, rejected = validate_rows(
        skew_join(
            feed.withColumn("event_key", col("event_id")),
            submissions,
            "event_key",
            "left",
        ),
        [
            *not_null_rules("person_id", "role", "status"),
            (
                ~col("status").isin(MARKED_ABSENT, MARKED_PRESENT),
                "status is neither 0 nor 1",
            ),
            (col("cg_key").isNull(), "event_id is not a cell-group meeting"),
        ],
    )
    attendance = deduplicate_by_key(
        valid, ["event_key", "person_id"], api_records.LATEST_RECORD_ORDERING
    ).select(
        col("person_id").alias("member_key"),
        "cg_key",
        "date_key",
        "event_key",
        col("status").try_cast("int").alias("attended"),
        col("role").alias("user_role"),
    )
    return ValidationResult(attendance, rejected.select(*feed.columns, "reject_reason"))


def feed_shifts(responses: DataFrame) -> ValidationResult:
    """Return the latest version of each feed shift, rejecting those with a null person, date or team."""
    records = api_records.get_latest_records(
        api_records.extract_records_by_type(responses, [api_records.FEED_SHIFT])
    )
    feed = records.select(
        *api_records.LINEAGE_COLUMNS,
        "person_id",
        "service_date",
        "team_name",
        "service_type",
        "position"
    )
    valid, rejected = validate_rows(
        feed, not_null_rules("person_id", "service_date", "team_name")
    )
    shifts = valid.select(
        col("record_id").alias("source_id"),
        col("person_id").alias("member_key"),
        date_key("service_date").alias("date_key"),
        "team_name",
        col("service_type").alias("ministry"),
        "position",
    )
    return ValidationResult(shifts, rejected)


def merge_sources(
    primary: DataFrame, secondary: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Union all primary rows with the unmatched secondary rows, tagging each with its `source`.

    Args:
        existing_keys: The distinct keys present in `primary`. All of its columns are used as the join key.
    """
    unmatched = secondary.join(existing_keys, existing_keys.columns, "left_anti")
    return union_by_name(
        [
            primary.withColumn("source", lit(PRIMARY)),
            unmatched.withColumn("source", lit(SUPPLEMENTARY)),
        ]
    )


def merged_attendance(star: Star) -> ValidationResult:
    """Return the attendance fact table merged with the feed's new (member, meeting) pairs, plus the feed's rejects."""
    secondary, rejected = feed_attendance(
        star.raw["raw_api_json"], star["fact_cg_submission"]
    )
    primary = star["fact_cg_attendance"]
    return ValidationResult(
        merge_sources(primary, secondary, primary.select(*MERGED_ATTENDANCE.key)),
        rejected,
    )


def merged_shifts(star: Star) -> ValidationResult:
    """Return the serving fact table merged with the feed's new shifts, plus the feed's rejects.

    The feed uses its own IDs and spellings, so shifts are matched on member, date and normalized team name.
    """
    natural_key = ["member_key", "date_key", "team"]
    normalized_team = lower(trim("team_name"))
    shifts, rejected = feed_shifts(star.raw["raw_api_json"])
    primary = (
        star["fact_serving"]
        .withColumnRenamed("serving_key", "source_id")
        .withColumn("team", normalized_team)
    )
    secondary = deduplicate_by_key(
        shifts.withColumn("team", normalized_team),
        natural_key,
        RowOrdering(then_smallest=("source_id",)),
    )
    return ValidationResult(
        merge_sources(primary, secondary, primary.select(*natural_key).distinct()).drop(
            "team"
        ),
        rejected,
    )


def publish_merged(
    table: Table, merged: ValidationResult, target: TableStore
) -> Release:
    """Overwrite a merged fact table and its rejects. The full rebuild lets late primary rows supersede feed rows."""
    draft = target.draft()
    run_in_parallel(
        target.spark,
        lambda: replace_all(draft, table, merged.accepted),
        lambda: draft.replace(rejects_table_name(table), merged.rejected),
    )
    return draft.publish()


def merged_fact(star: Star, name: str) -> ValidationResult:
    """Return the named table from `FACTS_WITH_FEED` with the feed merged in, plus the feed's rejects."""
    merged, rejected = (
        merged_attendance(star)
        if name == FACT_CG_ATTENDANCE.name
        else merged_shifts(star)
    )
    return ValidationResult(
        merged.withColumnRenamed("source_id", "serving_key"), rejected
    )


def resolve_table_definition(table: Table, df: DataFrame) -> Table:
    """Return the table's merged definition if it has one and `df` has a `source` column, otherwise `table`."""
    return (
        FACTS_WITH_FEED.get(table.name, table)
        if _SOURCE_FIELD.name in df.columns
        else table
    )


def with_second_feed(star: Star) -> Star:
    """Return a star for any report, with the feed merged into attendance and serving unless already included."""

    def merge_feed(table: Table, df: DataFrame) -> DataFrame:
        needs_merge = (
            table.name in FACTS_WITH_FEED and _SOURCE_FIELD.name not in df.columns
        )
        return merged_fact(star, table.name).accepted if needs_merge else df

    return star.mapped(merge_feed)
