"""Test that streaming output matches batch output regardless of batching, arrival order or crashes."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from flockhouse.crosscheck import sql_for
from flockhouse.operators.loads import rejects_table_name
from flockhouse.schema.raw import ATTENDANCE, CHECKIN_ATTENDANCE
from flockhouse.schema.star import FACT_CELEBRATION_ATTENDANCE
from flockhouse.sources.store import Draft
from flockhouse.star.meetings import rejected_attendance
from flockhouse.star.model import derive_star
from flockhouse.streaming.attendance import (
    LIVE_ATTENDANCE,
    PENDING_TABLE,
    stream_attendance,
)
from flockhouse.streaming.checkins import (
    WEEKLY_CHECKINS,
    stream_checkin_fact,
    stream_weekly_checkins,
)
from flockhouse.streaming.deliveries import Landing, run_with_restart_on_landing
from tests.support import (
    assert_same_table,
    group,
    make_attendance,
    make_meeting,
    run_sql,
    values,
    write_rows,
)


@pytest.fixture
def star(spark, awkward_dir):
    return derive_star(spark, awkward_dir)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return Landing(str(tmp_path / "landing"), max_files=1)


def split_into_batches(star, table, num_batches):
    rows = star.raw[table.name].toArrow().to_pylist()
    random.Random(7).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


def land_batch(landing, table, rows):
    folder = Path(landing.folder)
    write_rows(folder / f"{len(list(folder.iterdir()))}.parquet", table, rows)


def run_until_crash(start_query, monkeypatch, crash_after_publish):
    """Run a streaming query and inject a failure just before or after it publishes its first micro-batch."""
    original_publish = Draft.publish

    def inject_failure(draft):
        if crash_after_publish:
            original_publish(draft)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", inject_failure)
        start_query().awaitTermination()


def run_with_crashes(start_query, landing, table, batches, monkeypatch):
    """Land three batches, running the query after each, then restart it to recover.

    The first run succeeds, the second crashes before publishing and the third crashes after publishing.
    """
    land_batch(landing, table, batches[0])
    start_query().awaitTermination()
    for rows, crash_after_publish in zip(batches[1:], (False, True), strict=True):
        land_batch(landing, table, rows)
        run_until_crash(start_query, monkeypatch, crash_after_publish)
    start_query().awaitTermination()


def test_checkin_stream_deduplicates_redelivered_rows(
    star, awkward_dir, landing, store, monkeypatch
):
    first, second, third = split_into_batches(star, CHECKIN_ATTENDANCE, 3)

    def start_query():
        return stream_checkin_fact(landing, star.raw["raw_checkin_events"], store)

    run_with_crashes(
        start_query,
        landing,
        CHECKIN_ATTENDANCE,
        [first, second + second, third + first],
        monkeypatch,
    )

    stored_df = store.latest().read(FACT_CELEBRATION_ATTENDANCE.name)
    assert_same_table(
        stored_df.toArrow(),
        run_sql(awkward_dir, sql_for("fact_celebration_attendance")),
    )


def test_weekly_counts_include_late_data_and_recover_from_crashes(
    star, awkward_dir, landing, store, monkeypatch
):
    def start_query():
        return stream_weekly_checkins(landing, star.raw["raw_checkin_events"], store)

    run_with_crashes(
        start_query,
        landing,
        CHECKIN_ATTENDANCE,
        split_into_batches(star, CHECKIN_ATTENDANCE, 3),
        monkeypatch,
    )

    stored_df = store.latest().read(WEEKLY_CHECKINS.name)
    assert_same_table(
        stored_df.toArrow(), run_sql(awkward_dir, sql_for("weekly_checkins"))
    )


def test_attendance_and_rejects_are_deduplicated_regardless_of_arrival_order(
    star, awkward_dir, landing, store, monkeypatch
):
    def start_query():
        return stream_attendance(
            landing, star.raw["raw_events"], star.raw["raw_groups"], store
        )

    run_with_crashes(
        start_query,
        landing,
        ATTENDANCE,
        split_into_batches(star, ATTENDANCE, 3),
        monkeypatch,
    )

    release = store.latest()
    rejected_df = rejected_attendance(star.raw["raw_attendance"], star.meetings)
    assert_same_table(
        release.read(LIVE_ATTENDANCE.name).toArrow(),
        run_sql(awkward_dir, sql_for("winning_lines")),
    )
    assert_same_table(
        release.read(rejects_table_name(LIVE_ATTENDANCE)).toArrow(),
        rejected_df.distinct().toArrow(),
    )


def test_attendance_stays_pending_until_meeting_arrives_and_redelivery_is_idempotent(
    make_raw, landing, store
):
    records = [
        make_attendance(1, 1),
        make_attendance(1, 2, "?"),
        make_attendance(2, 1),
        make_attendance(3, 1),
        make_attendance(4, 1),
    ]

    def run_with_events(*events):
        raw = make_raw(groups=[group(1)], events=events)
        stream_attendance(
            landing, raw["raw_events"], raw["raw_groups"], store
        ).awaitTermination()
        release = store.latest()
        rejected_and_pending_keys = (
            values(release[name], "att_event_key")
            for name in (rejects_table_name(LIVE_ATTENDANCE), PENDING_TABLE)
        )
        return (
            values(release[LIVE_ATTENDANCE.name], "event_key"),
            *rejected_and_pending_keys,
        )

    for _ in range(2):
        land_batch(landing, ATTENDANCE, records)

    assert run_with_events(make_meeting(1), make_meeting(3, start="TBC")) == (
        [1],
        [1, 3],
        [2, 4],
    )
    assert run_with_events(make_meeting(1), make_meeting(2), make_meeting(3)) == (
        [1, 2, 3],
        [1],
        [4],
    )


def test_attendance_stream_handles_duplicate_meetings_and_null_keys(
    make_star, landing, store
):
    # The unparseable dates and flags are synthetic test values.
    events = [
        make_meeting(1),
        *[make_meeting(2, start="TBC")] * 2,
        make_meeting(3, grp_id=None),
        make_meeting(4, grp_id=2),
    ]
    records = [
        make_attendance(1, 1),
        make_attendance(1, None),
        make_attendance(None, 1),
        make_attendance(2, 1),
        make_attendance(2, 2, "?"),
        make_attendance(3, None),
        make_attendance(4, 1, "?"),
    ]
    star = make_star(
        groups=[group(1), group(2, type_key=0)], events=events, attendance=records
    )
    for batch in (records + records, []):
        land_batch(landing, ATTENDANCE, batch)

    stream_attendance(
        landing, star.raw["raw_events"], star.raw["raw_groups"], store
    ).awaitTermination()

    release = store.latest()
    assert values(release[LIVE_ATTENDANCE.name], *LIVE_ATTENDANCE.key) == [(1, 1)]
    assert values(release[rejects_table_name(LIVE_ATTENDANCE)], *ATTENDANCE.key) == [
        (1, None),
        (2, 1),
        (2, 2),
    ]
    assert values(release[PENDING_TABLE], *ATTENDANCE.key) == [(3, None)]
    assert values(
        rejected_attendance(star.raw["raw_attendance"], star.meetings), "att_user_key"
    ) == [None, 1, 1, 2, 2]


def test_empty_landing_zone_produces_readable_empty_table(star, landing, store):
    stream_checkin_fact(
        landing, star.raw["raw_checkin_events"], store
    ).awaitTermination()

    assert store.latest().read(FACT_CELEBRATION_ATTENDANCE.name).count() == 0


def test_running_query_restarts_only_on_new_raw_release():
    release_numbers = iter([1, 1, 2, 2])
    termination_results = iter([False, False, False, True])
    calls = []

    def start_query(raw):
        calls.append(raw.release_no)
        return SimpleNamespace(
            awaitTermination=lambda _: next(termination_results),
            stop=lambda: calls.append("stop"),
        )

    run_with_restart_on_landing(
        lambda: SimpleNamespace(release_no=next(release_numbers)), start_query
    )

    assert calls == [1, "stop", 2]
