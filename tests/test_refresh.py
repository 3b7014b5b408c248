import logging

import pytest
from flockhouse.quality.queries import validate_row_counts
from flockhouse.quality.validation import validate_attendance_reconciliation
from flockhouse.schema.star import STAR_TABLES
from flockhouse.star.model import open_warehouse
from tests.support import (
    row_multiset,
    make_checkin,
    group,
    make_membership,
    make_attendance,
    make_meeting,
    make_person,
    make_shift,
    values,
)


def make_valid_raw_tables(num_rows):
    """Build valid raw layer data with `num_rows` rows in every table."""
    ids = range(1, num_rows + 1)
    return {
        "users": [make_person(i) for i in ids],
        "groups": [group(i, leader_user_key=i) for i in ids],
        "group_membership": [make_membership(i, i) for i in ids],
        "events": [make_meeting(i, i) for i in ids],
        "attendance": [make_attendance(i, i) for i in ids],
        "checkin_events": [{} for _ in ids],
        "checkin_attendance": [make_checkin(i) for i in ids],
        "new_decisions": [{"nd_user_key": i} for i in ids],
        "discipleship_completion": [{"dc_user_key": None} for _ in ids],
        "serving_attendance": [make_shift(i) for i in ids],
    }


def collect_tables(tables):
    return {name: row_multiset(tables[name].toArrow()) for name in STAR_TABLES}


class SimulatedFailure(Exception):
    pass


def test_open_warehouse_raises_when_warehouse_is_missing(spark, store):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, store.root)
