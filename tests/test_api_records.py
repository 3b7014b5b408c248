"""Tests for API record parsing. All response bodies are synthetic, and some are deliberately malformed."""

from datetime import date

from flockhouse.functions.json_values import as_whole_number
from flockhouse.sources import api_records
from tests.support import make_api_record, make_api_response, utc, values


def test_unparseable_value_nulls_only_its_own_column(make_raw):
    valid_attributes = {
        "viewers": 5,
        "starts_at": "2025-01-05T02:00:00Z",
        "role": " a ",
        "service_date": "2024-02-29",
    }
    invalid_attributes = {
        "viewers": "5",
        "starts_at": "2025-01-05T25:00:00Z",
        "role": 5,
        "service_date": "2023-02-29",
    }
    well_formed_records = [
        make_api_record("Livestream", "007", **valid_attributes),
        make_api_record("Livestream", "draft", **invalid_attributes),
    ]
    raw_tables = make_raw(
        api_json=[
            make_api_response(
                *well_formed_records,
                None,
                7,
                {"type": "Team", "id": 3, "attributes": []},
            )
        ]
    )

    records = api_records.explode_records(raw_tables["raw_api_json"]).orderBy(
        "record_index"
    )

    columns = [
        "record_type",
        "record_id",
        "viewers",
        "starts_at",
        "role",
        "service_date",
    ]
    assert [
        list(row.values()) for row in records.select(*columns).toArrow().to_pylist()
    ] == [
        ["Livestream", 7, 5, utc("2025-01-05T02:00"), " a ", date(2024, 2, 29)],
        ["Livestream", *[None] * 5],
        [None] * 6,
        [None] * 6,
        ["Team", *[None] * 5],
    ]


def test_duplicate_json_keys_and_non_object_elements_do_not_drop_records(make_raw):
    elements = r'1,{"type":"Team","id":"4","x":1,"x":2},"{\"id\":\"5\"}",null,{"id":"6","attributes":[]}'
    responses = make_raw(
        api_json=[{"pj_json": f'{{"meta":1,"meta":2,"data":[{elements}]}}'}]
    )["raw_api_json"]

    records = api_records.explode_records(responses)

    assert values(records, "record_index", "record_id") == [
        (0, None),
        (1, 4),
        (2, None),
        (3, None),
        (4, 6),
    ]


def test_supports_custom_attributes(make_raw):
    responses = make_raw(
        api_json=[make_api_response(make_api_record("Room", 1, seats=40))]
    )["raw_api_json"]

    rooms = api_records.explode_records(responses, {"seats": as_whole_number})

    assert values(rooms, "record_type", "seats") == [("Room", 40)]
