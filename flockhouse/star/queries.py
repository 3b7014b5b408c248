"""Entry points that each build a single table from a raw layer.

Each load publishes to the store at `target` and returns the stored table. Without a target it uses a new store
in the session's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockhouse.conventions import DEFAULT_AS_OF
from flockhouse.operators.loads import replace_all
from flockhouse.schema import star as tables
from flockhouse.schema.model import Table
from flockhouse.sources.raw import RawLayer
from flockhouse.sources.store import TableStore
from flockhouse.star import history, second_feed, teams
from flockhouse.star.loading import publish_table
from flockhouse.star.model import Star, derive_star


def dim_member(
    spark: SparkSession,
    raw_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the member dimension, with ages as of the given date."""
    return _publish_and_read(
        derive_star(spark, raw_dir, as_of), tables.DIM_MEMBER, target
    )


def dim_cell_group(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the cell-group dimension."""
    return _publish_and_read(derive_star(spark, raw_dir), tables.DIM_CELL_GROUP, target)


def fact_cg_attendance(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Append new (member, meeting) pairs to the attendance fact table and store the rejected records."""
    return _publish_and_read(
        derive_star(spark, raw_dir), tables.FACT_CG_ATTENDANCE, target
    )


def fact_cg_submission(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Append new meetings to the submission fact table and store the rejected records."""
    return _publish_and_read(
        derive_star(spark, raw_dir), tables.FACT_CG_SUBMISSION, target
    )


def fact_decisions(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Append new forms to the decisions fact table, each with the member's current congregation."""
    return _publish_and_read(derive_star(spark, raw_dir), tables.FACT_DECISIONS, target)


def fact_discipleship(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the discipleship fact table, since enrolment statuses can change."""
    return _publish_and_read(
        derive_star(spark, raw_dir), tables.FACT_DISCIPLESHIP, target
    )


def fact_celebration_attendance(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Append new check-ins to the celebration attendance fact table."""
    return _publish_and_read(
        derive_star(spark, raw_dir), tables.FACT_CELEBRATION_ATTENDANCE, target
    )


def fact_serving(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Append new volunteer shifts to the serving fact table."""
    return _publish_and_read(derive_star(spark, raw_dir), tables.FACT_SERVING, target)


def merge_supplementary_attendance(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the attendance fact table merged with the records found only in the supplementary feed."""
    merged = second_feed.merged_attendance(derive_star(spark, raw_dir))
    table = second_feed.MERGED_ATTENDANCE
    return second_feed.publish_merged(
        table, merged, TableStore.at_or_scratch(spark, target)
    ).read(table.name)


def merge_supplementary_shifts(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the serving fact table merged with the shifts found only in the supplementary feed."""
    merged = second_feed.merged_shifts(derive_star(spark, raw_dir))
    table = second_feed.MERGED_SHIFTS
    return second_feed.publish_merged(
        table, merged, TableStore.at_or_scratch(spark, target)
    ).read(table.name)


def member_congregation_history(
    spark: SparkSession, raw_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite each member's congregation history, used for point-in-time attribution of past activity."""
    draft = TableStore.at_or_scratch(spark, target).draft()
    table = history.CONGREGATION_HISTORY
    replace_all(draft, table, history.congregation_history(derive_star(spark, raw_dir)))
    return draft.publish().read(table.name)


def serving_with_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the serving fact table with each team's current name and ministry. Nothing is stored."""
    raw = RawLayer.open(spark, raw_dir)
    return teams.serving_with_team(
        raw["raw_serving_attendance"], teams.current_teams(raw["raw_api_json"])
    )


def _publish_and_read(star: Star, table: Table, target: str | None) -> DataFrame:
    return publish_table(
        star, table, TableStore.at_or_scratch(star.spark, target)
    ).read(table.name)
