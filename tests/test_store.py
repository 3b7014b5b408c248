from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from flockhouse.operators.loads import (
    append_new,
    key_range_filter,
    read_with_action,
    replace_all,
    upsert,
)
from flockhouse.operators.tables import seed_table
from flockhouse.schema.model import Table, identifier, integer, text
from flockhouse.sources.store import MAX_LOADS, StaleDraftError, TableStore
from tests.support import values

FIELDS = (
    identifier("id", required=True),
    integer("date_key", required=True),
    text("note", 10),
)
DATED_TABLE = Table("notes", ("id",), FIELDS, dated_by="date_key")
UNDATED_TABLE = Table("notes", ("id",), FIELDS)


def publish(store, load_fn, table, *rows):
    draft = store.draft()
    load_fn(draft, table, seed_table(store.spark, rows, table.schema))
    return draft.publish()


def test_draft_is_not_visible_to_readers_until_published(spark, store):
    draft = store.draft()
    draft.replace("a", spark.range(2))
    draft.replace("b", draft.read("a"))
    assert store.latest().tables == {}

    draft.publish()

    reopened = TableStore(spark, store.root).latest()
    assert (values(reopened.read("a")), values(reopened.read("b"))) == ([0, 1], [0, 1])


def test_relative_root_resolves_to_absolute_uri_for_release_metadata(spark):
    assert TableStore(spark, "warehouse/").root == f"file:{Path.cwd()}/warehouse"


def test_failed_write_preserves_previous_table(spark, store):
    publish(store, replace_all, UNDATED_TABLE, (1, 20240101, "kept"))

    with pytest.raises(PySparkException):
        store.draft().replace(
            "notes",
            spark.range(5).select(assert_true(col("id") < 4).cast("int").alias("id")),
        )

    assert values(store.latest().read("notes"), "note") == ["kept"]


def test_overwriting_table_from_itself_keeps_earlier_releases_readable(store):
    publish(store, replace_all, UNDATED_TABLE, (1, 20240101, "a"), (2, 20240101, "b"))
    draft = store.draft()

    draft.replace("notes", draft.read("notes").filter("id = 2"))
    draft.publish()

    assert [
        values(store.release(release_no).read("notes"), "id") for release_no in (1, 2)
    ] == [[1, 2], [2]]


def test_unused_folders_excludes_retained_releases_and_in_progress_writes(spark, store):
    first_release = publish(store, replace_all, DATED_TABLE, (1, 20240101, "a"))
    publish(store, replace_all, DATED_TABLE, (1, 20240101, "b"), (2, 20240201, "b"))
    publish(store, upsert, DATED_TABLE, (1, 20240101, "c"))
    store.draft().replace("notes", spark.range(1))

    assert store.unused_folders(keep=3) == []
    assert store.unused_folders(keep=1) == [
        f"{store.root}/notes/{folder}"
        for folder in first_release.tables["notes"].folders
    ]


def test_concurrent_publish_raises_stale_draft_error(spark, store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.replace("a", spark.range(1))
    first_draft.publish()

    with pytest.raises(StaleDraftError):
        second_draft.publish()

    assert "a" in store.latest()


def test_append_rejects_schema_mismatch_and_read_rejects_unknown_table(spark, store):
    draft = store.draft()
    draft.append("a", spark.range(1))

    with pytest.raises(ValueError, match="columns"):
        draft.append("a", spark.range(1).toDF("other"))
    with pytest.raises(KeyError, match="no table b"):
        draft.read("b")


@pytest.mark.parametrize("table", [DATED_TABLE, UNDATED_TABLE])
def test_append_new_skips_existing_keys_regardless_of_date(store, table):
    publish(store, append_new, table, (1, 20240101, "first"))
    publish(store, append_new, table, (1, 20250101, "second"), (2, 19700101, "second"))
    release = publish(store, append_new, table, (2, 19700101, "third"))

    assert values(release.scan("notes"), "id", "note", "load_no") == [
        (1, "first", 1),
        (2, "second", 2),
    ]


@pytest.mark.parametrize("table", [DATED_TABLE, UNDATED_TABLE])
def test_upsert_inserts_updates_and_moves_rows_without_deleting(store, table):
    existing_rows = [
        (1, 20240101, None),
        (2, 20240102, "old"),
        (3, 20240201, "moves"),
        (4, 20240103, "absent"),
    ]
    publish(store, upsert, table, *existing_rows)

    incoming_rows = [
        (1, 20240101, None),
        (2, 20240102, None),
        (3, 20240301, "moves"),
        (5, 20240101, "new"),
    ]
    release = publish(store, upsert, table, *incoming_rows)

    assert values(read_with_action(release, table)) == [
        (1, 20240101, None, "unchanged"),
        (2, 20240102, None, "updated"),
        (3, 20240301, "moves", "updated"),
        (4, 20240103, "absent", "unchanged"),
        (5, 20240101, "new", "inserted"),
    ]
    assert values(
        publish(store, upsert, table, *incoming_rows).read("notes")
    ) == values(release.read("notes"))


def test_upsert_rewrites_only_month_partitions_with_updated_rows(store):
    publish(
        store,
        replace_all,
        DATED_TABLE,
        (1, 20240101, "old"),
        (2, 20240131, "same month"),
        (3, 20240201, "other month"),
    )

    release = publish(
        store, upsert, DATED_TABLE, (1, 20240101, "changed"), (4, 20240202, "added")
    )

    assert values(release.scan("notes"), "id", "load_no") == [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


@pytest.mark.parametrize("table", [DATED_TABLE, UNDATED_TABLE])
def test_upsert_rewrites_only_files_with_changed_rows(store, table):
    publish(store, upsert, table, (1, 20240101, "a"))
    baseline_release = publish(store, upsert, table, (2, 20240102, "b"))

    noop_release = publish(store, upsert, table, (1, 20240101, "a"), (2, 20240102, "b"))
    updated_release = publish(store, upsert, table, (2, 20240102, "c"))

    assert noop_release.tables["notes"] == baseline_release.tables["notes"]
    assert values(updated_release.scan("notes"), "id", "note", "load_no") == [
        (1, "a", 1),
        (2, "c", 4),
    ]


def test_upsert_rewrites_all_file_batches(store, monkeypatch):
    monkeypatch.setattr("flockhouse.operators.loads.KEYS_PER_REWRITE", 2)
    existing_rows = [(key, 20240101 + key % 3 * 100, "old") for key in range(9)]
    updated_rows = [(key, date_key, "new") for key, date_key, _ in existing_rows[:4]]
    publish(store, upsert, DATED_TABLE, *existing_rows)

    assert (
        values(publish(store, upsert, DATED_TABLE, *updated_rows).read("notes"))
        == updated_rows + existing_rows[4:]
    )


def test_compaction_limits_folder_count_and_preserves_load_numbers(spark, store):
    for load_no in range(1, 51):
        draft = store.draft()
        draft.append(
            "notes",
            spark.range(load_no, load_no + (load_no % 10 > 0), 1, 1),
            {"parity": col("id") % 2},
        )
        assert len(draft.publish().tables["notes"].folders) <= MAX_LOADS

    assert values(store.latest().scan("notes"), "id", "load_no") == [
        (n, n) for n in range(1, 51) if n % 10
    ]
    assert store.release(50).tables == store.release(49).tables


def test_key_range_filter_covers_incoming_range_and_matches_nothing_for_empty_input(
    spark,
):
    existing_df = spark.range(10).toDF("stored")

    assert values(
        existing_df.filter(key_range_filter(spark.range(3, 6, 2), "id", "stored"))
    ) == [3, 4, 5]
    assert (
        values(existing_df.filter(key_range_filter(spark.range(0), "id", "stored")))
        == []
    )
