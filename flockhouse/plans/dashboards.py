"""Storing the dashboard reports for the reporting tool."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from flockhouse.operators.tables import union_by_name
from flockhouse.reports import (
    celebration,
    cell_groups,
    evangelism,
    membership,
    mission,
    serving,
    training,
)
from flockhouse.reports.courses import with_participation
from flockhouse.session import DEFAULT_WORKERS, run_in_parallel
from flockhouse.sources.store import Release, TableStore
from flockhouse.star.model import Star

Report = Callable[[Star], DataFrame]

# The reports on the dashboards, by subject area. Each is stored under its function's name.
PILLARS: dict[str, tuple[Report, ...]] = {
    "membership": (
        membership.cg_size_by_year,
        membership.staff_demographics,
        membership.cg_leader_demographics,
        membership.membership_ratio,
    ),
    "cell_group": (
        cell_groups.cg_weekly_attendance,
        cell_groups.cg_health,
        cell_groups.cg_weekly_by_zone,
        cell_groups.cg_avg_by_zone,
        cell_groups.cg_weekly_rate_by_group,
        cell_groups.cg_submission_rate,
        cell_groups.cg_non_submissions,
        cell_groups.pastor_attendance,
        cell_groups.zone_leader_visits,
        cell_groups.cg_active_sessions,
    ),
    "evangelism": (
        evangelism.decisions_monthly,
        evangelism.decisions_by_congregation,
        evangelism.decisions_by_form,
        evangelism.baptisms_by_congregation,
        evangelism.discipleship_by_start_month,
        evangelism.discipleship_status,
    ),
    "serving": (
        serving.serving_active_pct,
        serving.serving_tiers,
        serving.serving_by_team,
    ),
    "celebration": (
        celebration.celebration_by_kind,
        celebration.celebration_by_congregation,
        celebration.celebration_wow,
        celebration.youth_attendance,
    ),
    "training": (
        training.training_engagement,
        training.leadership_track_completion,
        training.specialized_track_participation,
    ),
    "mission": (
        mission.mcpp1_completion,
        mission.mcpp2_completion,
        mission.mission_trip_participation,
    ),
}


def publish_dashboards(
    star: Star,
    target: TableStore,
    pillars: Collection[str] = tuple(PILLARS),
    workers: int = DEFAULT_WORKERS,
) -> Release:
    """Compute the reports of the chosen pillars from one star, and publish them together in place of the old ones."""
    if unknown := set(pillars) - set(PILLARS):
        raise ValueError(
            f"Unknown pillars {sorted(unknown)}; choose from {list(PILLARS)}."
        )
    draft = target.draft()
    if {"training", "mission"} & set(pillars):
        star = with_participation(star)

    def store(report: Report) -> None:
        draft.replace(report.__name__, report(star))

    reports = [report for pillar in pillars for report in PILLARS[pillar]]
    run_in_parallel(
        target.spark, *(partial(store, report) for report in reports), workers=workers
    )
    return draft.publish()


def read_published_reports(published: Release) -> dict[str, DataFrame]:
    """The dashboard reports that a release holds, by name."""
    names = (report.__name__ for reports in PILLARS.values() for report in reports)
    return {name: published.read(name) for name in names if name in published}


def dashboard_summary(published: Release) -> DataFrame:
    """Each stored `report` with its `pillar` and `row_count`."""
    return union_by_name(
        published.read(report.__name__).select(
            lit(report.__name__).alias("report"),
            lit(pillar).alias("pillar"),
            count("*").alias("row_count"),
        )
        for pillar, reports in PILLARS.items()
        for report in reports
        if report.__name__ in published
    )
