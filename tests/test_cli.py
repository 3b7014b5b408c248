import pytest

from flockhouse.cli import main
from flockhouse.schema.raw import CHECKIN_ATTENDANCE
from tests.support import (
    make_checkin,
    group,
    make_attendance,
    make_meeting,
    make_person,
    make_api_record,
    make_api_response,
    values,
    write_raw,
    write_rows,
)


def test_single_table_update_commands(tmp_path, store, capsys):
    new_person = make_api_record(
        "Person", 2, first_name="Bo", last_name="Ng", status="active"
    )
    response = make_api_response(
        new_person,
        make_api_record(
            "Person", 1, first_name="Renamed", last_name="Ng", status="active"
        ),
    )
    attendance_tables = {
        "groups": [group(1)],
        "events": [make_meeting(1)],
        "attendance": [make_attendance(1, 1)],
    }
    raw_dir = write_raw(
        tmp_path, users=[make_person(1)], api_json=[response], **attendance_tables
    )

    for command in (
        ["install"],
        ["top-up", raw_dir],
        ["merge-late", raw_dir],
        ["sync", raw_dir],
        ["unused", "--keep", "1"],
    ):
        assert main([*command, store.root]) == 0

    assert values(store.latest().read("fact_cg_submission"), "event_key") == [1]
    assert values(store.latest().read("fact_cg_attendance"), "member_key") == [1]
    assert values(store.latest().read("people"), "user_id") == [1, 2]
    assert capsys.readouterr().out.startswith(f"{store.root}/people/load=")


def test_stream_processes_available_files_and_exits(spark, tmp_path, store):
    raw_dir = write_raw(tmp_path / "extracts", checkin_events=[{}])
    landing_dir = str(tmp_path / "landing")
    write_rows(
        f"{landing_dir}/1.parquet",
        CHECKIN_ATTENDANCE,
        [make_checkin(1, "2024-01-06T22:30")],
    )

    assert (
        main(
            [
                "stream",
                raw_dir,
                landing_dir,
                store.root,
                "checkins",
                "--time-zone",
                "Asia/Singapore",
            ]
        )
        == 0
    )

    assert values(store.latest().read("fact_celebration_attendance"), "date_key") == [
        20240107
    ]


def test_rejects_unknown_report_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["report", "anywhere", "finance"])

    assert "cg_health" in capsys.readouterr().err
