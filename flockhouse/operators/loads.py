"""Load strategies for a declared table in a draft: overwrite, append new keys, or upsert."""

from collections.abc import Callable, Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    substring,
    when,
)

from flockhouse.functions.dates import to_date_key, year_from_key, year_month_from_key
from flockhouse.operators.slices import checksum, bucket_id, filter_by_buckets
from flockhouse.operators.tables import conform_to_schema
from flockhouse.schema.model import Table
from flockhouse.session import cut_lineage
from flockhouse.sources.store import Draft, Partitioning, Release

YEAR_PARTITION = "date_year"
MONTH_PARTITION = "date_month"
SYNC_PARTITION = "sync_month"
STORAGE_COLUMNS = (YEAR_PARTITION, MONTH_PARTITION, SYNC_PARTITION, "load_no")
UNKNOWN_MONTH = "other"
_MONTH_INDEX_MARKER = "months_indexed_before_release"
KEYS_PER_REWRITE = 1_000_000

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Takes an incoming and a stored row as structs, and returns whether the incoming row replaces the stored one.
ReplacementRule = Callable[[Column, Column], Column]


def rejects_table_name(table: Table) -> str:
    """Return the name of the table holding source rows rejected from `table`, each with a `reject_reason`."""
    return f"{table.name}_rejects"


def changes_table_name(table: Table) -> str:
    """Return the name of the table holding the rows inserted or updated by the last upsert into `table`."""
    return f"{table.name}_changes"


def month_index_table_name(table: Table) -> str:
    """Return the name of the index that maps buckets of the table's first key column to month partitions."""
    return f"{table.name}_months"


def create_if_missing(draft: Draft, table: Table) -> None:
    draft.create_if_missing(table.name, table.schema, _partitioning(table))


def replace_all(draft: Draft, table: Table, rows: DataFrame) -> None:
    draft.replace(
        table.name, conform_to_schema(rows, table.schema), _partitioning(table)
    )


def append_new(
    draft: Draft, table: Table, rows: DataFrame, among: DataFrame | None = None
) -> None:
    """Append rows whose key is not stored yet. Stored rows are never modified, so the load is idempotent.

    Args:
        rows: Incoming rows, at most one per key.
        among: For a small batch, the stored rows that could match its keys, such as the result of `scan_buckets`.
    """
    if among is not None:
        _append(
            draft,
            table,
            rows.join(_disable_broadcast(among), list(table.key), "left_anti"),
        )
    else:
        _append(draft, table, find_new_rows(draft, table, rows))


def find_new_rows(release: Release, table: Table, rows: DataFrame) -> DataFrame:
    """Return rows with new keys. Suits mostly loaded input, as only buckets whose keys differ are shuffled."""
    if table.name not in release:
        return rows
    stored = release.read(table.name)
    key = table.key[0]
    new_checksums, old_checksums = (
        df.groupBy(bucket_id(key)).agg(checksum(*table.key)) for df in (rows, stored)
    )
    changed_buckets = cut_lineage(
        new_checksums.join(old_checksums, ["slice", "digest"], "left_anti")
    )
    candidates = _disable_broadcast(filter_by_buckets(stored, key, changed_buckets))
    return filter_by_buckets(rows, key, changed_buckets).join(
        candidates, list(table.key), "left_anti"
    )


def scan_buckets(draft: Draft, table: Table, buckets: DataFrame) -> DataFrame:
    """Return the table's `scan_files` rows whose first key column falls in one of the `buckets`.

    Date-partitioned tables are pruned to the months that contain such rows. The months come from a small index of the
    stored data, which this function refreshes. Source dates are not used, as they may have changed since the load.
    """
    create_if_missing(draft, table)
    if not table.dated_by:
        return filter_by_buckets(draft.scan_files(table.name), table.key[0], buckets)
    key = table.key[0]
    index = month_index_table_name(table)
    watermark = draft.mark(table.name, _MONTH_INDEX_MARKER)
    new_entries = draft.scan(table.name, written_since=int(watermark or 0)).select(
        bucket_id(key), MONTH_PARTITION
    )
    draft.replace(
        index,
        (new_entries.union(draft.read(index)) if watermark else new_entries).distinct(),
    )
    draft.set_mark(table.name, _MONTH_INDEX_MARKER, str(draft.number))
    months = (
        draft.read(index)
        .join(buckets, "slice", "left_semi")
        .agg(collect_set(MONTH_PARTITION))
        .first()[0]
    )
    return filter_by_buckets(
        draft.scan_files(table.name).filter(col(MONTH_PARTITION).isin(months)),
        key,
        buckets,
    )


def differs(incoming: Column, stored: Column) -> Column:
    return ~incoming.eqNullSafe(stored)


def upsert(
    draft: Draft,
    table: Table,
    rows: DataFrame,
    replace_if: ReplacementRule = differs,
    among: DataFrame | None = None,
) -> None:
    """Insert rows with new keys and update stored rows for which `replace_if` is true. Nothing is deleted.

    Only files that contain an updated row are rewritten, in batches. Their unchanged rows are copied using a broadcast
    anti join on the updated keys, which avoids a shuffle. See `append_new` for `rows` and `among`.
    """
    create_if_missing(draft, table)
    stored = draft.scan_files(table.name) if among is None else among
    draft.replace(
        changes_table_name(table),
        _detect_changes(table, rows, _disable_broadcast(stored), replace_if),
    )
    changes = draft.read(changes_table_name(table))
    # Materialise the updated keys once, so that each batch of files does not rescan all the changes.
    updated_keys = cut_lineage(
        changes.filter(col("file").isNotNull()).select("file", *table.key)
    )
    updates_per_file = dict(updated_keys.groupBy("file").count().collect())
    # Exclude all affected files before the first append, which may compact the loads they belong to.
    batches = [
        (files, draft.leave_out_files(table.name, files))
        for files in _batch_files_for_rewrite(updates_per_file)
    ]
    for files, batch_rows in batches:
        batch_keys = updated_keys.filter(col("file").isin(files)).select(*table.key)
        unchanged_rows = batch_rows.join(
            broadcast(batch_keys), list(table.key), "left_anti"
        )
        if not unchanged_rows.isEmpty():
            _append(draft, table, unchanged_rows, rebalance=False)
    if updates_per_file or not changes.isEmpty():
        _append(draft, table, changes)


def read_with_action(release: Release, table: Table) -> DataFrame:
    """Read the table with an `action` column showing what the last upsert did to each row."""
    actions = release.read(changes_table_name(table)).select(*table.key, "action")
    rows = release.read(table.name).join(actions, list(table.key), "left")
    return rows.select(
        *table.columns, coalesce("action", lit(UNCHANGED)).alias("action")
    )


def months_between(start_date: date, end_date: date) -> Column:
    """Build a partition filter for the months covering `start_date` to `end_date`, inclusive."""
    return col(MONTH_PARTITION).between(
        to_date_key(start_date) // 100, to_date_key(end_date) // 100
    )


def sync_month(sync_column: str) -> Column:
    """Extract the yyyy-MM prefix of a sync date. Null and malformed dates map to `UNKNOWN_MONTH`."""
    month = substring(sync_column, 1, 7)
    return when(month.rlike(r"^20\d\d-[01]\d"), month).otherwise(UNKNOWN_MONTH)


def key_range_filter(rows: DataFrame, source_column: str, stored_column: str) -> Column:
    """Build a filter for stored ids between the minimum and maximum id in `rows`.

    Ids increase over time, so for a small batch Parquet statistics let the scan skip most historical data.
    """
    min_id, max_id = rows.agg(F.min(source_column), F.max(source_column)).first()
    return col(stored_column).between(lit(min_id), lit(max_id))


def _disable_broadcast(stored: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark estimates sizes from compressed files and would broadcast millions of keys."""
    return stored.hint("merge")


def _detect_changes(
    table: Table, rows: DataFrame, stored: DataFrame, replace_if: ReplacementRule
) -> DataFrame:
    """Return the rows to insert or update, with their `action` and, for updates, the `previous` row and its `file`."""
    new = rows.select(*table.columns).alias("new")
    old = stored.select(*table.columns, "stored_in").alias("old")
    incoming, previous = (
        struct(*(f"{side}.{column}" for column in table.columns))
        for side in ("new", "old")
    )
    is_new = col("stored_in").isNull()
    return (
        new.join(
            old,
            [col(f"new.{column}") == col(f"old.{column}") for column in table.key],
            "left",
        )
        .select(
            incoming.alias("incoming"),
            when(~is_new, previous).alias("previous"),
            "stored_in",
        )
        .filter(is_new | replace_if(col("incoming"), col("previous")))
        .select(
            "incoming.*",
            when(is_new, INSERTED).otherwise(UPDATED).alias("action"),
            "previous",
            "stored_in",
        )
        .withColumnRenamed("stored_in", "file")
    )


def _batch_files_for_rewrite(
    updates_per_file: Mapping[str, int],
) -> Iterator[list[str]]:
    """Yield file batches with at most `KEYS_PER_REWRITE` updated rows. A file over the limit gets its own batch."""
    batch, key_count = [], 0
    for file, count in sorted(updates_per_file.items()):
        if batch and key_count + count > KEYS_PER_REWRITE:
            yield batch
            batch, key_count = [], 0
        batch.append(file)
        key_count += count
    if batch:
        yield batch


def _append(
    draft: Draft, table: Table, rows: DataFrame, rebalance: bool = True
) -> None:
    draft.append(
        table.name,
        conform_to_schema(rows, table.schema),
        _partitioning(table),
        rebalance,
    )


def _partitioning(table: Table) -> Partitioning:
    if table.synced_by:
        return {SYNC_PARTITION: sync_month(table.synced_by)}
    if table.dated_by is None:
        return {}
    return {
        YEAR_PARTITION: year_from_key(table.dated_by),
        MONTH_PARTITION: year_month_from_key(table.dated_by),
    }
