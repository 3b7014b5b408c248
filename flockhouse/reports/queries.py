"""Convenience wrappers that run reports directly on the raw layer when no warehouse has been built.

See the underlying report functions for how each metric is calculated.

Each wrapper derives only the star tables it needs and publishes nothing. If a warehouse exists, it is cheaper
to call the report directly: `cell_groups.cg_health(open_warehouse(spark, root))`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockhouse.conventions import DEFAULT_AS_OF
from flockhouse.reports import cell_groups
from flockhouse.star.model import derive_star
from flockhouse.star.second_feed import with_second_feed


def cg_weekly_attendance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the weekly cell group attendance trend."""
    return cell_groups.cg_weekly_attendance(derive_star(spark, raw_dir))


def cg_health(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return monthly attendance, visitor and leader metrics per congregation."""
    return cell_groups.cg_health(derive_star(spark, raw_dir))


def cg_health_with_submission(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return `cg_health` with submission rates, to distinguish low attendance from missing submissions."""
    return cell_groups.cg_health_with_submission(derive_star(spark, raw_dir))


def cg_health_with_second_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return `cg_health` including attendance from the second feed."""
    return cell_groups.cg_health(with_second_feed(derive_star(spark, raw_dir)))


def cg_weekly_by_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return attendance per zone and week."""
    return cell_groups.cg_weekly_by_zone(derive_star(spark, raw_dir))


def cg_avg_by_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each zone's mean weekly attendance with the mean across all zones."""
    return cell_groups.cg_avg_by_zone(derive_star(spark, raw_dir))


def cg_churchwide_avg_by_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the zone average as shown on the legacy dashboard, for comparison at cutover."""
    return cell_groups.cg_churchwide_avg_by_zone(derive_star(spark, raw_dir))


def cg_weekly_rate_by_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the weekly attendance rate per group."""
    return cell_groups.cg_weekly_rate_by_group(derive_star(spark, raw_dir))


def cg_attendance_vs_roster(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each group's weekly attendance with its recorded size."""
    return cell_groups.cg_attendance_vs_roster(derive_star(spark, raw_dir))


def pastor_attendance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the meetings each pastor led, per group and week."""
    return cell_groups.pastor_attendance(derive_star(spark, raw_dir))


def zone_leader_visits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count each zone leader's visits per group and week."""
    return cell_groups.zone_leader_visits(derive_star(spark, raw_dir))


def visitor_visitation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count visits by non-members per group."""
    return cell_groups.visitor_visitation(derive_star(spark, raw_dir))


def cg_submission_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the weekly attendance submission rate per congregation."""
    return cell_groups.cg_submission_rate(derive_star(spark, raw_dir))


def cg_non_submissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List meetings with an outstanding attendance submission."""
    return cell_groups.cg_non_submissions(derive_star(spark, raw_dir))


def cg_active_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count held and cancelled meetings per week."""
    return cell_groups.cg_active_sessions(derive_star(spark, raw_dir))


def cg_scheduled_pct(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the percentage of expected weekly meetings that were scheduled, per congregation and year."""
    return cell_groups.cg_scheduled_pct(derive_star(spark, raw_dir))
