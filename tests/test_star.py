"""Test dimension and fact table business rules against hand-computed expected results."""

from datetime import date

from flockhouse.codes import TRAINING_TYPE
from flockhouse.conventions import Conventions
from flockhouse.schema.star import STAR_TABLES
from flockhouse.star import second_feed, teams
from flockhouse.star.meetings import rejected_attendance, rejected_meetings
from tests.support import (
    make_checkin,
    group,
    make_membership,
    make_attendance,
    make_meeting,
    make_person,
    make_api_record,
    make_api_response,
    make_shift,
    values,
)


def values_sorted_by_key(df, key, column):
    return [value for _, value in values(df, key, column)]


def test_all_tables_match_declared_schema(make_star):
    star = make_star()

    for name, table in STAR_TABLES.items():
        assert star[name].dtypes == [
            (field.name, field.data_type.simpleString()) for field in table.fields
        ]


def test_dim_date_uses_calendar_year_with_iso_week(make_star):
    dim_date_df = make_star()["dim_date"]

    assert dim_date_df.count() == 4018
    assert values(dim_date_df.filter("date_key = 20210103")) == [
        (
            20210103,
            date(2021, 1, 3),
            2021,
            1,
            1,
            "January  ",
            53,
            3,
            "Sunday   ",
            0,
            "Weekend",
        )
    ]


def test_age_band_51_to_65_is_omitted_unless_enabled(make_star):
    birthdates = [
        "2013-03-16",
        "2013-03-15",
        "1975-03-16",
        "1975-03-15",
        "1960-03-15",
        "2071-05-09",
        "1987-02-30",
    ]
    users = [
        make_person(person_id, birthdate=birthdate)
        for person_id, birthdate in enumerate([*birthdates, None])
    ]

    def get_age_bands(**options):
        star = make_star(conventions=Conventions(**options), users=users)
        return values_sorted_by_key(star["dim_member"], "member_key", "age_group")

    assert get_age_bands() == [
        "12 and below",
        "13 - 17",
        "36 - 50",
        "66 and above",
        "66 and above",
        "12 and below",
        None,
        None,
    ]
    assert get_age_bands(complete_age_bands=True)[2:5] == [
        "36 - 50",
        "51 - 65",
        "66 and above",
    ]


def test_is_baptized_is_true_unless_null_empty_or_single_space(make_star):
    star = make_star(
        users=[
            make_person(person_id, baptized=value)
            for person_id, value in enumerate([None, "", " ", "  ", "No"])
        ]
    )

    assert values_sorted_by_key(star["dim_member"], "member_key", "is_baptized") == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_member_congregation_comes_from_most_recently_joined_cell_group(make_star):
    star = make_star(
        users=[make_person(1), make_person(2), make_person(3), make_person(4)],
        groups=[
            group(1, "EN"),
            group(2, "CN", status="ARCHIEVED"),
            group(3, "BM", type_key=TRAINING_TYPE),
            group(4, None),
        ],
        group_membership=[
            *(
                make_membership(1, 2, "2024-02-01"),
                make_membership(1, 1, "2024-01-01"),
                make_membership(1, 3, "2024-03-01"),
            ),
            *(make_membership(2, 1, "2024-01-01"), make_membership(2, 4, "2024-02-01")),
            *(make_membership(3, 2, "2024-01-01"), make_membership(3, 1, "2024-01-01")),
        ],
    )

    assert values_sorted_by_key(
        star["dim_member"], "member_key", "congregation_key"
    ) == [3, None, 1, None]


def test_group_statuses_and_tags_are_matched_exactly(make_star):
    groups = [
        group(1, "EN-1", status="ARCHIEVED"),
        group(2, "en", status="ARCHIVED"),
        group(3, "NXG", status="NEW"),
    ]

    assert values(
        make_star(groups=groups)["dim_cell_group"],
        "cg_key",
        "status",
        "congregation_key",
    ) == [
        (1, "Archived", 1),
        (2, "Active", None),
        (3, "New", None),
    ]


def test_meetings_keep_local_date_and_unparseable_rows_are_rejected(make_star):
    star = make_star(
        groups=[group(1), group(2, type_key=TRAINING_TYPE)],
        events=[
            make_meeting(
                1, start="2024-01-02T01:30:00+08:00", cancelled="1 ", committed=""
            ),
            make_meeting(2, start="TBC", cancelled="true"),
            make_meeting(3, cancelled="true"),
            make_meeting(4, grp_id=2, start="TBC"),
        ],
    )

    assert values(star["fact_cg_submission"]) == [(1, 20240102, 1, 1, 1)]
    assert values(rejected_meetings(star.meetings), "event_id", "reject_reason") == [
        (2, "event_startdatetime is not a date"),
        (3, "event_canceled is not an integer"),
    ]


def test_attendance_deduplication_keeps_latest_valid_record_and_prefers_attended_on_ties(
    make_star,
):
    star = make_star(
        groups=[group(1)],
        events=[make_meeting(1, cancelled="true"), make_meeting(2, start="")],
        attendance=[
            *(
                make_attendance(1, 1, "1", synced="2024-01-03"),
                make_attendance(1, 1, "0", synced="2024-01-04"),
                make_attendance(1, 1, synced=None),
            ),
            *(
                make_attendance(1, 2, "0", "leader"),
                make_attendance(1, 2, "01", "visitor"),
                make_attendance(1, 2, "1", "member"),
            ),
            *(
                make_attendance(1, 3, "1"),
                make_attendance(1, 3, "n/a", synced="2025-01-01"),
                make_attendance(1, 3, "n/a", synced="2025-01-01"),
            ),
            *(
                make_attendance(1, None),
                make_attendance(2, 4),
                make_attendance(9, None),
            ),
        ],
    )

    assert values(
        star["fact_cg_attendance"], "member_key", "attended", "user_role"
    ) == [
        (1, 0, "member"),
        (2, 1, "member"),
        (3, 1, "member"),
    ]
    assert values(
        rejected_attendance(star.raw["raw_attendance"], star.meetings),
        "att_user_key",
        "reject_reason",
    ) == [
        (None, "att_user_key is missing"),
        (3, "att_status is not an integer"),
        (3, "att_status is not an integer"),
        (4, "event_startdatetime is not a date"),
    ]


def test_service_name_maps_to_first_matching_congregation(make_star):
    star = make_star(
        checkin_events=[
            {"ce_name": name}
            for name in ("NXG English", "Sunday bm Service", "EN Prayer", "nxg camp")
        ],
        checkin_attendance=[
            make_checkin(None, service=service) for service in (1, 2, 3, 4, 99, None)
        ],
    )

    assert values_sorted_by_key(
        star["fact_celebration_attendance"], "checkin_key", "congregation_key"
    ) == [1, 2, None, 8]


def test_shifts_use_latest_team_attributes_with_per_column_fallback(make_raw):
    raw = make_raw(
        serving_attendance=[
            make_shift(1, team_key=key, team_name="Old", service_type="Own")
            for key in (1, 2, None)
        ],
        api_json=[
            make_api_response(
                make_api_record("Team", 1, team_name="", service_type=None),
                at="2026-03-02",
            ),
            make_api_response(
                make_api_record("Team", 1, team_name="Stale", service_type="Stale"),
                at="2026-03-01",
            ),
        ],
    )

    shifts_df = teams.serving_with_team(
        raw["raw_serving_attendance"], teams.current_teams(raw["raw_api_json"])
    )

    assert values(shifts_df, "serving_key", "team_name", "ministry") == [
        (1, "", "Own"),
        (2, "Old", "Own"),
        (3, "Old", "Own"),
    ]


def test_second_feed_adds_only_attendance_missing_from_primary_source(make_star):
    def make_feed_attendance(person_id, status, event_id=1):
        return make_api_record(
            "FeedAttendance",
            1,
            person_id=person_id,
            event_id=event_id,
            role="member",
            status=status,
        )

    star = make_star(
        groups=[group(1)],
        events=[make_meeting(1)],
        attendance=[make_attendance(1, 1, "0")],
        api_json=[
            make_api_response(
                make_feed_attendance(1, "1"),
                make_feed_attendance(2, "0"),
                make_feed_attendance(2, "1"),
                make_feed_attendance(2, "yes"),
                make_feed_attendance(3, "1", event_id=9),
            )
        ],
    )

    merged_df, rejected_df = second_feed.merged_attendance(star)

    assert values(merged_df, "member_key", "attended", "source") == [
        (1, 0, "primary"),
        (2, 1, "supplementary"),
    ]
    assert values(rejected_df, "person_id", "reject_reason") == [
        (2, "status is neither 0 nor 1"),
        (3, "event_id is not a cell-group meeting"),
    ]


def test_second_feed_shifts_are_deduplicated_by_normalized_team_name(make_star):
    def make_feed_shift(record_id, team_name):
        return make_api_record(
            "FeedShift",
            record_id,
            person_id=1,
            service_date="2026-03-01",
            team_name=team_name,
        )

    star = make_star(
        serving_attendance=[
            make_shift(1, team_name="Band"),
            make_shift(1, team_name="Band"),
        ],
        api_json=[
            make_api_response(
                make_feed_shift(5, " BAND "),
                make_feed_shift(7, "ushers"),
                make_feed_shift(6, "Ushers "),
                make_feed_shift(8, "Choir"),
                make_feed_shift(8, None),
            )
        ],
    )

    merged_df, rejected_df = second_feed.merged_shifts(star)

    assert values(merged_df, "source", "source_id", "team_name") == [
        ("primary", 1, "Band"),
        ("primary", 2, "Band"),
        ("supplementary", 6, "Ushers "),
    ]
    assert values(rejected_df, "record_id", "reject_reason") == [
        (8, "team_name is missing")
    ]
