import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flockhouse.plans.landing import LandingError
from flockhouse.plans.queries import land_raw_layer
from flockhouse.schema.raw import RAW_TABLES
from flockhouse.sources.raw import RawLayer
from tests.support import (
    assert_same_table,
    row_multiset,
    make_person,
    values,
    write_raw,
)


def test_landing_is_idempotent_and_reports_source_statistics(
    spark, awkward_dir, empty_dir, store
):
    empty_stats_df = land_raw_layer(spark, empty_dir, store.root)
    assert values(empty_stats_df) == [
        (name, len(RAW_TABLES[name].fields), 0, 0, 0) for name in sorted(RAW_TABLES)
    ]

    for _ in range(2):
        stats_df = land_raw_layer(spark, awkward_dir, store.root)

    landed = RawLayer.open(spark, store.root)
    for name, *stats in stats_df.collect():
        source = pq.read_table(f"{awkward_dir}/{name}.parquet")
        assert_same_table(landed[name].toArrow(), source)
        null_count = sum(column.null_count for column in source.columns)
        assert stats == [
            source.num_columns,
            source.num_rows,
            len(row_multiset(source)),
            null_count,
        ]
        assert pq.read_schema(landed[name].inputFiles()[0]).types == source.schema.types


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda users: users.drop_columns("user_role"),
            "raw_users.user_role should be string but is missing",
        ),
        (
            lambda users: users.set_column(0, "user_id", [["1", "2"]]),
            "raw_users.user_id should be bigint but is string",
        ),
        (
            lambda users: users.set_column(3, "user_child", [["", None]]),
            "raw_users.user_child holds a null",
        ),
        (
            lambda users: pa.concat_tables([users, users]),
            "raw_users repeats a value of user_id",
        ),
    ],
)
def test_landing_fails_on_schema_or_constraint_violation(
    spark, tmp_path, store, damage, message
):
    extracts_dir = write_raw(
        tmp_path / "extracts", users=[make_person(1), make_person(2)]
    )
    path = f"{extracts_dir}/raw_users.parquet"
    pq.write_table(damage(pq.read_table(path)), path)

    with pytest.raises(LandingError, match=message):
        land_raw_layer(spark, extracts_dir, store.root)

    assert store.latest().tables == {}
