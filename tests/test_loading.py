"""Tests for loading individual star schema tables across successive nightly runs."""

from datetime import date

from flockhouse.operators.loads import rejects_table_name
from flockhouse.plans.late_submissions import merge_late_submissions
from flockhouse.schema.star import (
    FACT_CG_ATTENDANCE,
    FACT_CG_SUBMISSION,
    FACT_DECISIONS,
    FACT_DISCIPLESHIP,
)
from flockhouse.star.attendance_loads import (
    HIGH_WATER_MARK,
    load_attendance_from_watermark,
)
from flockhouse.star.loading import publish_table
from tests.support import (
    group,
    make_membership,
    make_attendance,
    make_meeting,
    make_person,
    values,
)

ONE_MEETING = {"groups": [group(1)], "events": [make_meeting(1)]}
FIRST_SYNC = [
    make_attendance(1, 1, synced="2024-01-03"),
    make_attendance(1, 2, "?", synced="2024-01-03"),
    make_attendance(1, 3, "?", synced="2024-01-05"),
]
SECOND_SYNC = [
    *FIRST_SYNC,
    make_attendance(1, 1, "0", synced="2024-01-06"),
    make_attendance(1, 4, synced="2024-01-04"),
    make_attendance(1, 5, synced="2024-01-05"),
    make_attendance(1, 6, synced=None),
]


def publish_from_watermark(star, store):
    draft = store.draft()
    load_attendance_from_watermark(draft, star)
    return draft.publish()


def test_attendance_load_resumes_from_watermark_without_duplicates(make_star, store):
    publish_from_watermark(make_star(**ONE_MEETING, attendance=FIRST_SYNC), store)
    assert store.latest().mark(FACT_CG_ATTENDANCE.name, HIGH_WATER_MARK) == "2024-01-05"

    for _ in range(2):
        release = publish_from_watermark(
            make_star(**ONE_MEETING, attendance=SECOND_SYNC), store
        )

        stored_df = release.scan(FACT_CG_ATTENDANCE.name)
        assert values(stored_df, "member_key", "attended", "load_no") == [
            (1, 1, 1),
            (5, 1, 2),
            (6, 1, 2),
        ]
        assert values(
            release.read(rejects_table_name(FACT_CG_ATTENDANCE)), "att_user_key"
        ) == [2, 3]
        assert release.mark(FACT_CG_ATTENDANCE.name, HIGH_WATER_MARK) == "2024-01-06"


def test_invalid_sync_date_does_not_block_later_loads(make_star, store):
    initial_records = [
        make_attendance(1, 1, synced="2024-01-03"),
        make_attendance(1, 2, synced="2062-01-03"),
        make_attendance(1, 3, synced="unknown"),
    ]
    publish_table(
        make_star(**ONE_MEETING, attendance=initial_records), FACT_CG_ATTENDANCE, store
    )

    updated_star = make_star(
        **ONE_MEETING,
        attendance=[*initial_records, make_attendance(1, 4, synced="2024-01-04")]
    )
    release = publish_table(updated_star, FACT_CG_ATTENDANCE, store)

    assert values(release.read(FACT_CG_ATTENDANCE.name), "member_key") == [1, 2, 3, 4]


def test_unpublished_load_does_not_advance_watermark_and_can_be_retried(
    make_star, store
):
    publish_from_watermark(make_star(**ONE_MEETING, attendance=FIRST_SYNC), store)
    updated_star = make_star(**ONE_MEETING, attendance=SECOND_SYNC)

    load_attendance_from_watermark(store.draft(), updated_star)
    assert store.latest().mark(FACT_CG_ATTENDANCE.name, HIGH_WATER_MARK) == "2024-01-05"

    release = publish_from_watermark(updated_star, store)
    assert values(release.read(FACT_CG_ATTENDANCE.name), "member_key") == [1, 5, 6]


def test_meeting_rescheduled_to_another_month_keeps_one_row_per_person(
    make_star, store
):
    publish_table(
        make_star(**ONE_MEETING, attendance=[make_attendance(1, 1)]),
        FACT_CG_ATTENDANCE,
        store,
    )
    records = [
        make_attendance(1, 1),
        make_attendance(1, 1, synced="2024-06-02"),
        make_attendance(1, 2, synced="2024-06-02"),
    ]

    updated_star = make_star(
        groups=[group(1)],
        events=[make_meeting(1, start="2024-06-01")],
        attendance=records,
    )
    release = publish_table(updated_star, FACT_CG_ATTENDANCE, store)

    assert values(release.read(FACT_CG_ATTENDANCE.name), "member_key", "date_key") == [
        (1, 20240102),
        (2, 20240601),
    ]


def test_decision_keeps_congregation_assigned_at_load_time(make_star, store):
    base_tables = {
        "users": [make_person(1)],
        "groups": [group(1, "EN"), group(2, "BM")],
    }
    decision = {"nd_user_key": 1}
    late_decision = {"nd_user_key": 1, "nd_submitted_at": date(2020, 1, 1)}
    publish_table(
        make_star(
            **base_tables,
            group_membership=[make_membership(1, 1)],
            new_decisions=[decision]
        ),
        FACT_DECISIONS,
        store,
    )

    updated_star = make_star(
        **base_tables,
        group_membership=[make_membership(1, 2)],
        new_decisions=[decision, late_decision]
    )
    release = publish_table(updated_star, FACT_DECISIONS, store)

    assert values(
        release.read(FACT_DECISIONS.name), "decision_key", "congregation_key"
    ) == [(1, 1), (2, 2)]


def test_removes_enrolments_deleted_from_source(make_star, store):
    publish_table(make_star(discipleship_completion=[{}, {}]), FACT_DISCIPLESHIP, store)

    updated_star = make_star(
        discipleship_completion=[{"dc_workflow_completion": "Completed"}]
    )
    release = publish_table(updated_star, FACT_DISCIPLESHIP, store)

    assert values(
        release.read(FACT_DISCIPLESHIP.name), "discipleship_key", "status"
    ) == [(1, "Completed")]


def test_late_submission_is_skipped_by_load_and_applied_by_merge(make_star, store):
    publish_table(
        make_star(groups=[group(1)], events=[make_meeting(1), make_meeting(2)]),
        FACT_CG_SUBMISSION,
        store,
    )
    updated_star = make_star(
        groups=[group(1)], events=[make_meeting(1, committed="2024-06-01")]
    )

    load_release = publish_table(updated_star, FACT_CG_SUBMISSION, store)
    merge_release = merge_late_submissions(updated_star.raw, store)

    assert values(
        load_release.read(FACT_CG_SUBMISSION.name), "event_key", "submitted"
    ) == [(1, 0), (2, 0)]
    assert values(
        merge_release.read(FACT_CG_SUBMISSION.name), "event_key", "submitted"
    ) == [(1, 1), (2, 0)]
