"""Helpers for building small raw layers and comparing results. All people and groups in the tests are fictional."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flockhouse.codes import CELL_GROUP_TYPE
from flockhouse.schema.raw import RAW_TABLES

DEFAULT_VALUES = {
    "string": "x",
    "int": 0,
    "bigint": 0,
    "date": date(2024, 1, 1),
    "timestamp": datetime(2024, 1, 1, tzinfo=UTC),
    "timestamp_ntz": datetime(2024, 1, 1),
}


def write_rows(path, table, rows):
    """Write rows to Parquet with the table's schema. Omitted primary keys get the 1-based row number; other required columns get defaults."""
    defaults = {
        field.name: DEFAULT_VALUES[field.data_type.simpleString()]
        for field in table.fields
        if field.required
    }
    keys = (
        {table.key[0]: row_number} if table.has_primary_key else {}
        for row_number in range(1, len(rows) + 1)
    )
    complete_rows = [defaults | key | row for key, row in zip(keys, rows, strict=True)]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(complete_rows, to_arrow_schema(table.schema)), path
    )


def write_raw(raw_dir, **tables):
    """Write all twelve raw extracts. Pass rows by table name without the `raw_` prefix; omitted tables are written empty."""
    for name, table in RAW_TABLES.items():
        write_rows(
            Path(raw_dir) / f"{name}.parquet",
            table,
            tables.pop(name.removeprefix("raw_"), []),
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(raw_dir)


def make_person(user_id, **columns):
    return {"user_id": user_id, "user_status": "active"} | {
        f"user_{name}": value for name, value in columns.items()
    }


def group(grp_id, tag="EN", **columns):
    cell_group = {
        "grp_id": grp_id,
        "grp_type_key": CELL_GROUP_TYPE,
        "grp_tag_congregation": tag,
    }
    return cell_group | {f"grp_{name}": value for name, value in columns.items()}


def make_membership(user_id, grp_id, at="2024-01-01"):
    return {
        "member_user_key": user_id,
        "member_grp_key": grp_id,
        "member_joined_date": utc(at),
    }


def make_meeting(
    event_id, grp_id=1, start="2024-01-02 20:00:00", cancelled="0", committed=None
):
    return {
        "event_id": event_id,
        "event_group_key": grp_id,
        "event_startdatetime": start,
        "event_canceled": cancelled,
        "event_att_committed_at": committed,
    }


def make_attendance(event_id, user_id, status="1", role="member", synced="2024-01-03"):
    return {
        "att_event_key": event_id,
        "att_user_key": user_id,
        "att_status": status,
        "att_user_role": role,
        "att_job_date": synced,
    }


def make_checkin(user_id, at="2024-01-07", service=1, kind="Regular", **columns):
    base_row = {
        "ca_user_key": user_id,
        "ca_created_at": utc(at),
        "ca_ce_key": service,
        "ca_kind": kind,
    }
    return base_row | {f"ca_{name}": value for name, value in columns.items()}


def make_shift(user_id, day="2026-03-01", **columns):
    base_row = {"sa_user_key": user_id, "sa_service_date": date.fromisoformat(day)}
    return base_row | {f"sa_{name}": value for name, value in columns.items()}


def make_api_record(record_type, record_id, **attributes):
    return {"type": record_type, "id": str(record_id), "attributes": attributes}


def make_api_response(*records, at="2026-03-01"):
    return {
        "pj_json": json.dumps({"data": records}),
        "pj_datetime": datetime.fromisoformat(at),
    }


def utc(timestamp):
    return datetime.fromisoformat(str(timestamp)).replace(tzinfo=UTC)


def values(df, *columns):
    """Collect the given columns (default: all), sorted ascending with nulls first. Return tuples, or scalars for a single column."""
    selected_df = df.select(*columns or df.columns)
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in selected_df.orderBy(*selected_df.columns).collect()
    ]


def row_multiset(table):
    """Return the rows of an Arrow table as a multiset for order-independent comparison."""
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(raw_dir, sql):
    """Run DuckDB SQL over a directory of raw extracts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_TABLES:
            connection.read_parquet(f"{raw_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])
