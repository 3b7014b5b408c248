"""Edge case tests for reports, with hand-calculated expected values."""

from datetime import date

import pytest

from flockhouse.codes import SERVING_TIERS
from flockhouse.conventions import Conventions
from flockhouse.reports import cell_groups
from tests.support import group, make_attendance, make_meeting, values

LOW, MODERATE, HIGH = (label for _, label in SERVING_TIERS)
ENGLISH = [{"ce_name": "English"}]


def test_reports_zone_average_alongside_overall_average(make_star):
    star = make_star(
        groups=[
            group(1, tag_zone="A"),
            group(2, tag_zone="B"),
            group(3, tag_zone="Never met"),
        ],
        events=[
            make_meeting(1, 1, "2024-01-02"),
            make_meeting(2, 1, "2024-01-09"),
            make_meeting(3, 2, "2024-01-02"),
        ],
        attendance=[
            make_attendance(event_id, user_id)
            for event_id, num_attendees in {1: 2, 2: 4, 3: 9}.items()
            for user_id in range(num_attendees)
        ],
    )

    assert values(cell_groups.cg_avg_by_zone(star)) == [
        ("A", 3.0, 5.0),
        ("B", 9.0, 5.0),
    ]
    assert values(cell_groups.cg_churchwide_avg_by_zone(star)) == [
        ("A", 5.0),
        ("B", 5.0),
        ("Never met", 5.0),
    ]


def test_cancelled_meetings_require_no_submission(make_star):
    events = [
        make_meeting(1, committed="2024-01-03"),
        make_meeting(2, committed=""),
        make_meeting(3),
        make_meeting(4, cancelled="1"),
    ]
    star = make_star(groups=[group(1)], events=events)

    assert values(cell_groups.cg_submission_rate(star)) == [
        ("EN - English", 2024, 1, 2, 3, 66.7)
    ]
    assert values(cell_groups.cg_non_submissions(star), "event_date") == [
        date(2024, 1, 2)
    ]
    assert values(cell_groups.cg_active_sessions(star)) == [(2024, 1, 3, 1)]


@pytest.mark.parametrize(
    ("iso_week_years", "weeks"),
    [(False, [(2024, 1, 2)]), (True, [(2024, 1, 1), (2025, 1, 1)])],
)
def test_late_december_falls_in_week_one_of_same_year_unless_iso_week_years_enabled(
    make_star, iso_week_years, weeks
):
    star = make_star(
        conventions=Conventions(iso_week_years=iso_week_years),
        groups=[group(1)],
        events=[
            make_meeting(1, start="2024-01-02"),
            make_meeting(2, start="2024-12-30"),
            make_meeting(3, start="2019-12-31"),
        ],
    )

    assert (
        values(
            cell_groups.cg_active_sessions(star),
            "year",
            "week_of_year",
            "active_sessions",
        )
        == weeks
    )
