"""Generate a small raw layer with the edge cases that its schemas allow.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from short lists, so that
ties, duplicates, nulls, unknown keys and boundary dates are common.
"""

import json
import random
from datetime import date, datetime

from flockhouse import codes
from tests.support import utc

PEOPLE = [*range(1, 60), -5, 0, 2**62]
GROUPS = [*range(1, 30), 2**40]
MEETINGS = list(range(1, 150))
UNKNOWN_IDS = [None, None, 999]

DAYS = """1970-01-01 2019-12-31 2020-01-01 2020-12-31 2021-01-01 2021-01-04 2023-12-12 2024-01-01 2024-02-29 2024-12-30
2025-01-01 2025-03-14 2025-03-15 2025-03-16 2025-09-14 2025-09-15 2025-09-16 2025-12-14 2025-12-15 2025-12-31
2026-01-01 2026-01-18 2026-01-19 2026-02-28 2026-03-01 2026-03-15 2026-03-16 2026-03-31 2026-04-01 2030-12-31
2031-01-01""".split()
INVALID_DATES = [
    "",
    "TBC",
    "2025-02-30",
    "0000-00-00",
    "2025-1-2",
    " 2025-01-02",
    "20250102",
    "2025",
    "２０２５-01-02",
]
FLAGS = ["0", "1"] * 12 + [
    " 1",
    "0 ",
    "01",
    "+1",
    "-1",
    "2",
    "",
    "true",
    "1.0",
    "1\n",
    "\t1",
    "1e0",
    "2147483648",
    "١",
]
NAMES = ["Ann", "Ann ", "ANN", "Zoé", "Zoe\N{COMBINING ACUTE ACCENT}", "明", ""]
TEAMS = ["Band", "BAND", " band ", "Café", "Cafe\N{COMBINING ACUTE ACCENT}", ""]
SERVICES = [
    *(
        "English",
        "english",
        "English",
        "x EN y",
        "EN Dawn",
        "x\xa0EN\xa0y",
        "Bahasa and English",
        "x bm y",
    ),
    *(
        "CHINESE 厅",
        "Myanmar",
        "x NP y",
        "Tamil",
        "x\nFilipino",
        "English NXG",
        "nxg lab",
        "NextGen",
        "Next Gen",
        "",
    ),
]
GROUP_NAMES = [
    "Alpha",
    "alpha",
    "MCPP1",
    "mcpp2",
    "MCPP1+MCPP2",
    "MCPP 1",
    "Commission",
    "d&d",
    "Faith Formation II",
]
OFFICES = [
    None,
    "Youth Pastor",
    "pastor",
    "Zone Leader",
    *codes.STAFF_OFFICES,
    *codes.CELL_LEADER_OFFICES,
]
BIRTHDATES = [
    "2013-03-15",
    "2013-03-16",
    "2008-02-29",
    "2002-03-15T00:00",
    "1990-03-16",
    "1975-03-15",
    "2071-05-09",
]
RESPONSE_BODIES = [
    "",
    "{}",
    "null",
    '"late"',
    '{"data":null}',
    '{"data":{}}',
    '{"data":[]}',
    '{"data":[{"ty',
    '[{"data":[{}]}]',
]


def make_edge_case_tables(seed):
    """Generate edge-case rows for each table, in the format that `write_raw` expects."""
    rng = random.Random(seed)

    def make_rows(count_or_keys, **choices):
        """Generate random rows. `count_or_keys` is a row count, or a dict mapping the key column to its values."""
        keys = (
            [{}] * count_or_keys
            if isinstance(count_or_keys, int)
            else [{name: key} for name, keys in count_or_keys.items() for key in keys]
        )
        return [
            key | {name: rng.choice(options) for name, options in choices.items()}
            for key in keys
        ]

    user_ids = PEOPLE + UNKNOWN_IDS
    group_ids = GROUPS + UNKNOWN_IDS
    dates = [date.fromisoformat(day) for day in DAYS]
    timestamps = [
        utc(day + time) for day in DAYS for time in ("T00:00:00", "T23:59:59.999999")
    ]
    start_times = [
        day + time for day in DAYS for time in ("", "T23:30:00Z", "T00:30:00+08:00")
    ] + INVALID_DATES
    group_types = (
        [codes.CELL_GROUP_TYPE] * 5
        + [codes.TRAINING_TYPE] * 3
        + [codes.INITIATIVE_TYPE, 7]
    )
    form_texts = [
        "",
        "NXG-led",
        "nxg",
        "ACCESS",
        "CC2",
        "_CC",
        "校CC园",
        "éCC",
        "Outside",
        "y" * 1001,
    ]
    return {
        "users": make_rows(
            {"user_id": PEOPLE},
            user_first_name=NAMES,
            user_last_name=NAMES,
            user_birthdate=[None, *BIRTHDATES * 2, *INVALID_DATES],
            user_gender=[None, "Male", "Female", "unspecified", "😀" * 7],
            user_membership=[None, "church member", *codes.MEMBERSHIP_CLASSES * 2],
            user_status=["active"] * 6 + ["inactive", "Active", "active "],
            user_role=OFFICES,
            user_baptized=[None, "", " ", "  ", "No", "Yes"],
        ),
        "groups": make_rows(
            {"grp_id": GROUPS},
            grp_name=GROUP_NAMES,
            grp_type_key=group_types,
            grp_leader_user_key=PEOPLE[:12] + UNKNOWN_IDS,
            grp_tag_zone=["North", "north", ""],
            grp_tag_district=[None, "East"],
            grp_tag_subzone=["A", ""],
            grp_tag_congregation=[
                None,
                "en",
                " EN",
                "NXG",
                "E",
                "ENGLISH",
                *["EN-1", "BM", "CN", "MM", "FP"] * 2,
            ],
            grp_tag_ministry=[None, "Level 1", "level 1", "Frequent", "Other"],
            grp_size=[0, 3, 16, 2**31 - 1],
            grp_status=[None, "ACTIVE", "NEW", "new", "ARCHIEVED", "ARCHIVED"],
        ),
        "group_membership": make_rows(
            200,
            member_user_key=user_ids,
            member_grp_key=group_ids,
            member_joined_date=timestamps[18:54:3],
        ),
        "events": make_rows(
            {"event_id": MEETINGS},
            event_group_key=group_ids,
            event_startdatetime=start_times,
            event_canceled=["0"] * 20 + FLAGS,
            event_att_committed_at=[
                None,
                None,
                "",
                "2025-12-31T23:59:59Z",
                "2026-01-01",
                "soon",
            ],
        ),
        "attendance": make_rows(
            3000,
            att_event_key=MEETINGS + MEETINGS[:10] * 20 + UNKNOWN_IDS,
            att_group_key=group_ids,
            att_user_key=user_ids,
            att_user_role=[
                "member",
                "leader",
                "visitor",
                "Leader",
                "visitor ",
                "",
                "￮",
                "😀",
            ],
            att_status=FLAGS,
            att_job_date=[None, "", "2025-12-30", "2025-12-31", "2026-01-01", "later"],
        ),
        "checkin_events": [{"ce_name": name} for name in SERVICES],
        "checkin_attendance": make_rows(
            700,
            ca_user_key=user_ids,
            ca_ce_key=[*range(1, len(SERVICES)), *UNKNOWN_IDS],
            ca_kind=["Regular", "Guest", "Volunteer", "guest", ""],
            ca_created_at=[*timestamps, utc("1969-12-31T23:59:59.5")],
            ca_checked_in_by_user_key=[None] * 1500 + [1] * 100 + PEOPLE,
        ),
        "new_decisions": make_rows(
            150,
            nd_user_key=user_ids,
            nd_form_submitted=[112029, 117917, 5],
            nd_form_title=form_texts,
            nd_reason=form_texts,
            nd_submitted_at=dates,
        ),
        "discipleship_completion": make_rows(
            200,
            dc_user_key=user_ids,
            dc_started_at=dates,
            dc_completed_at=[None, *dates],
            dc_workflow_completion=[
                "Completed",
                "Completed",
                "completed",
                "In progress",
                "",
            ],
        ),
        "serving_teams_membership": make_rows(
            60, stm_user_key=user_ids, stm_team_key=[None, 1, 2]
        ),
        "serving_attendance": make_rows(
            600,
            sa_user_key=user_ids + [None, 1, 2] * 15,
            sa_team_key=[None, *range(12)],
            sa_team_name=TEAMS,
            sa_service_type=["Worship", ""],
            sa_service_date=dates,
        ),
        "api_json": make_rows(
            {"pj_json": RESPONSE_BODIES + [_make_api_page(rng) for _ in range(60)]},
            pj_datetime=[datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 9)],
        ),
    }


def _make_api_page(rng):
    attribute_options = {
        "first_name": NAMES,
        "last_name": NAMES,
        "membership": codes.MEMBERSHIP_CLASSES,
        "status": ["active", "0", "1", "1", " 1"],
        "team_name": TEAMS,
        "service_type": ["Media", ""],
        "position": ["Lead"],
        "role": ["member", ""],
        "service_id": [1, 2, 999],
        "person_id": [1, 2, 3, 777],
        "event_id": MEETINGS[:25],
        "total_count": [0, 40, -1],
        "guest_count": [3, 2**63 - 1, 2**63],
        "viewers": [0, 15],
        "starts_at": ["2026-03-15T00:00:00Z", "2026-03-15T23:59:59Z"] * 3
        + ["2026-02-30T00:00:00Z", "2026-03-15"],
        "service_date": [*DAYS[-8:], "2026-02-30", "2026-03-01T00:00:00Z"],
        "extra": [{"tags": ["a"]}],
    }
    malformed_values = [None, True, 1.5, "12", 12, ["x"], {"x": 1}]

    def sample_value(options):
        return rng.choice(malformed_values if rng.random() < 0.08 else options)

    def make_record():
        attributes = {
            name: sample_value(options)
            for name, options in attribute_options.items()
            if rng.random() < 0.95
        }
        types = [
            "Person",
            "Team",
            "EventTime",
            "Livestream",
            "FeedShift",
            "FeedAttendance",
            "team",
            "",
            "a/b",
        ]
        ids = [*map(str, range(1, 25)), "007", "500", "draft", "-1", " 1", "", "9" * 20]
        return sample_value(
            [
                {
                    "type": sample_value(types),
                    "id": sample_value(ids),
                    "attributes": sample_value([attributes]),
                }
            ]
        )

    return json.dumps(
        {"data": [make_record() for _ in range(rng.randint(1, 20))]},
        ensure_ascii=rng.random() < 0.5,
    )
