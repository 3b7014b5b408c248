"""Registry of all reports, analyses and audits that run on the star schema, keyed by name."""

from itertools import chain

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
from flockhouse.plans.dashboards import PILLARS, Report
from flockhouse.quality.constraints import check_raw_constraints, check_star_constraints
from flockhouse.quality.rejects import rejects_by_reason
from flockhouse.quality.sync_runs import audit_sync_runs
from flockhouse.quality.validation import VALIDATIONS
from flockhouse.reports import (
    celebration,
    cell_groups,
    evangelism,
    membership,
    mission,
    serving,
    training,
)

ADDITIONAL_REPORTS = (
    membership.cg_observed_size_by_year,
    membership.pastor_demographics,
    membership.lost_sheep_pct,
    cell_groups.cg_health_with_submission,
    cell_groups.cg_churchwide_avg_by_zone,
    cell_groups.cg_attendance_vs_roster,
    cell_groups.cg_scheduled_pct,
    cell_groups.visitor_visitation,
    evangelism.youth_campus_decisions,
    evangelism.discipleship_completions,
    serving.serving_roster_pct,
    serving.serving_tiers_roster,
    celebration.celebration_inperson_livestream,
    celebration.headcount_wow,
    celebration.assimilation_rate,
    training.leadership_level_progression,
    training.specialized_track_attendance,
    mission.course_completion_by_congregation,
)
INSIGHTS = (
    engagement.member_engagement_profile,
    engagement.decision_followup_funnel,
    streaks.cg_attendance_streaks,
    hierarchy.cg_hierarchy_rollup,
    hierarchy.cg_oversight_chain,
    sketches.approx_attendance_quantiles,
    households.checkin_family_circles,
    lapse_risk.lost_sheep_risk,
    lapse_risk.lost_sheep_call_list,
    forecast.celebration_forecast,
    forecast.celebration_outlook,
    duplicates.match_duplicate_people,
)
AUDITS = (
    *VALIDATIONS,
    check_raw_constraints,
    check_star_constraints,
    rejects_by_reason,
    audit_sync_runs,
)

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in chain(*PILLARS.values(), ADDITIONAL_REPORTS, INSIGHTS, AUDITS)
}
