"""Entry points that run each analysis directly on the raw layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockhouse.conventions import DEFAULT_AS_OF
from flockhouse.insights import (
    duplicates,
    engagement,
    forecast,
    hierarchy,
    households,
    lapse_risk,
    sketches,
    streaks,
)
from flockhouse.sources.store import TableStore
from flockhouse.star.model import derive_star


def member_engagement_profile(
    spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each member's engagement profile, for pastoral follow-up."""
    return engagement.member_engagement_profile(derive_star(spark, raw_dir, as_of))


def decision_followup_funnel(
    spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the funnel from decision to serving, showing where people drop off."""
    return engagement.decision_followup_funnel(derive_star(spark, raw_dir, as_of))


def cg_attendance_streaks(
    spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return attendance and absence streaks per person and cell group."""
    return streaks.cg_attendance_streaks(derive_star(spark, raw_dir, as_of))


def cg_hierarchy_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Roll up yearly attendance to subzone, zone, district and church level."""
    return hierarchy.cg_hierarchy_rollup(derive_star(spark, raw_dir))


def cg_oversight_chain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each cell group's parent, root and depth in the oversight hierarchy, flagging cycles."""
    return hierarchy.cg_oversight_chain(derive_star(spark, raw_dir))


def approx_unique_attendees(
    spark: SparkSession,
    raw_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate distinct attendees per month, per year and overall, from monthly sketches written to `target`."""
    release = sketches.store_monthly_reach(
        derive_star(spark, raw_dir, as_of), TableStore.at_or_scratch(spark, target)
    )
    return sketches.reach_by_period(release.read(sketches.MONTHLY_REACH))


def approx_attendance_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate the quartiles of per-person attendance rates by congregation and year."""
    return sketches.approx_attendance_quantiles(derive_star(spark, raw_dir))


def checkin_family_circles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Infer family circles from who checks in whom."""
    return households.checkin_family_circles(derive_star(spark, raw_dir))


def lost_sheep_risk(
    spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each attendee's lapse risk six months before `as_of`, with the observed outcome."""
    return lapse_risk.lost_sheep_risk(derive_star(spark, raw_dir, as_of))


def lost_sheep_call_list(
    spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return current attendees by descending lapse risk, so that leaders can prioritise calls."""
    return lapse_risk.lost_sheep_call_list(derive_star(spark, raw_dir, as_of))


def celebration_forecast(
    spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest each congregation's forecast against its actual check-ins in the last eight complete weeks."""
    return forecast.celebration_forecast(derive_star(spark, raw_dir, as_of))


def celebration_outlook(
    spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each congregation's check-ins for the next eight weeks."""
    return forecast.celebration_outlook(derive_star(spark, raw_dir, as_of))


def match_duplicate_people(
    spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return duplicate registrations of the same person, with the evidence for each match."""
    return duplicates.match_duplicate_people(derive_star(spark, raw_dir, as_of))
