import re
from datetime import date

import pytest

from flockhouse.operators.tables import seed_table
from flockhouse.quality import queries, validation
from flockhouse.quality.parity import attendance_parity, diff_reports
from tests.support import (
    group,
    make_attendance,
    make_meeting,
    make_person,
    make_shift,
    values,
)


def is_date(text):
    try:
        return date.fromisoformat(text[:10]).isoformat() == text[:10]
    except ValueError:
        return False


def is_integer(text):
    return (
        bool(re.fullmatch(r" *[+-]?[0-9]+ *", text)) and -(2**31) <= int(text) < 2**31
    )


def reference_violations(layer, tables):
    data = {table.name: layer[table.name].toArrow().to_pydict() for table in tables}
    for table in tables:
        keys = [
            key
            for key in zip(*(data[table.name][name] for name in table.key), strict=True)
            if None not in key
        ]
        yield table.name, ",".join(table.key), "unique", len(keys) - len(set(keys))
        for field in table.fields:
            column = data[table.name][field.name]
            non_null_values = [value for value in column if value is not None]
            if field.required:
                yield table.name, field.name, "not_null", len(column) - len(
                    non_null_values
                )
            if field.max_length:
                yield table.name, field.name, "length", sum(
                    len(value) > field.max_length for value in non_null_values
                )
            if field.text_format:
                is_valid = {"date": is_date, "integer": is_integer}[field.text_format]
                yield table.name, field.name, field.text_format, sum(
                    not is_valid(value) for value in non_null_values
                )
            if field.points_to:
                parent_keys = set(data[field.points_to.name][field.points_to.key[0]])
                yield table.name, field.name, "reference", sum(
                    value not in parent_keys for value in non_null_values
                )


def test_orphan_check_counts_rows_and_ignores_null_member_keys(make_star):
    star = make_star(
        users=[make_person(1)],
        serving_attendance=[
            make_shift(1),
            make_shift(None),
            make_shift(2),
            make_shift(2),
        ],
    )

    orphans_df = validation.validate_orphans(star).filter("orphan_count > 0")

    assert values(orphans_df) == [("fact_serving: missing member_key", 2)]


@pytest.mark.parametrize("rows_kept", [2, 1])
def test_reconciliation_balances_only_when_fact_is_complete(make_star, rows_kept):
    records = [
        make_attendance(1, 1),
        make_attendance(1, 1),
        make_attendance(1, 1, "?"),
        make_attendance(1, 2),
        make_attendance(1, None, "?"),
        make_attendance(9, 1),
    ]
    star = make_star(groups=[group(1)], events=[make_meeting(1)], attendance=records)
    star = star.replacing(
        fact_cg_attendance=star["fact_cg_attendance"].limit(rows_kept)
    )

    assert dict(values(validation.validate_attendance_reconciliation(star))) == {
        "raw CG attendance records": 5,
        "fact_cg_attendance": rows_kept,
        "rejected": 2,
        "superseded": 1,
    }


def test_diff_reports_is_null_safe_and_detects_duplicate_keys(spark):
    old_rows = [
        (None, 1, None),
        ("gone", None, None),
        ("moved", 1, 2),
        ("blanked", 1, 1),
        ("twice", 1, 1),
    ]
    new_rows = [
        (None, 1, None),
        ("added", 1, 1),
        ("moved", 1, 3),
        ("blanked", None, 1),
        ("twice", 1, 1),
        ("twice", 1, 1),
    ]

    diff_df = diff_reports(
        *(
            seed_table(spark, rows, "k string, a int, b int")
            for rows in (old_rows, new_rows)
        ),
        ["k"]
    )

    assert diff_df.columns == ["k", "old_a", "new_a", "old_b", "new_b", "difference"]
    assert values(diff_df) == [
        ("added", None, 1, None, 1, "extra"),
        ("blanked", 1, None, 1, 1, "changed"),
        ("gone", None, None, None, None, "missing"),
        ("moved", 1, 1, 2, 3, "changed"),
        ("twice", 1, 1, 1, 1, "repeated"),
    ]


def test_attendance_parity_detects_double_counting_in_legacy_report(spark, make_star):
    star = make_star(
        groups=[group(1)],
        events=[make_meeting(1)],
        attendance=[make_attendance(1, 1), make_attendance(1, 1)],
    )
    legacy_df = seed_table(
        spark,
        [(1, 2024, 1, 2)],
        "cg_key bigint, year int, week_of_year int, attended bigint",
    )

    assert values(attendance_parity(star, legacy_df)) == [(1, 2024, 1, 2, 1, "changed")]
