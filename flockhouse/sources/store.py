"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes its contents first, so a failed job would leave readers with no data.
Instead, every write goes to a new directory, and a small release manifest lists the directories of each table::

    <root>/_releases/0000000002.json
    <root>/fact_serving/load=1-5f0c.../date_year=2026/date_month=202602/part-...parquet
    <root>/fact_serving/load=2-9b1e.../date_year=2026/date_month=202603/part-...parquet

Readers use the latest manifest, so they see all of a job's tables or none. Nothing is ever deleted.
A store expects one writer at a time.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring_index
from pyspark.sql.types import StructField, StructType

from flockhouse.operators.tables import empty_table
from flockhouse.session import new_scratch_path
from flockhouse.sources.files import HadoopDirectory

RELEASES_DIR = "_releases"
# When a table exceeds this many loads, the smaller half are compacted into one.
MAX_LOADS = 12
_LOAD_DIR_PATTERN = re.compile(r"load=(\d+)-[0-9a-f]{32}")

Partitioning = Mapping[str, Column]


class StaleDraftError(RuntimeError):
    """Raised when another job published a release after this draft was started."""


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a release manifest.

    Attributes:
        schema: The written schema, including partition columns, in Spark's JSON format.
        folders: The data directories or individual files, relative to the table directory.
        marks: Watermarks that track how far the table's sources have been loaded.
    """

    schema: dict
    partition_columns: list[str]
    folders: list[str]
    marks: dict[str, str] = field(default_factory=dict)


class TableStore:
    """A root directory and the releases published in it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)
        self.root = self.folder.root

    @classmethod
    def at_or_scratch(
        cls, spark: SparkSession, root: str | None = None
    ) -> "TableStore":
        """Open the store at `root`, defaulting to a new one in the session's shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    def latest(self) -> "Release":
        """Return the latest published release, or the empty release 0 if there is none."""
        name = self.folder.last_match(f"{RELEASES_DIR}/*.json")
        return self.release(int(name.removesuffix(".json")) if name else 0)

    def release(self, release_no: int) -> "Release":
        if release_no == 0:
            return Release(self, 0, {}, {})
        manifest = self.folder.read_json(_release_file(release_no))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Release(self, release_no, tables, manifest["notes"])

    def draft(self) -> "Draft":
        """Start the next release as a copy of the latest."""
        latest = self.latest()
        return Draft(self, latest.number + 1, latest.tables, latest.notes)

    def unused_folders(self, keep: int) -> list[str]:
        """List load directories not referenced by the last `keep` releases, for use by a retention policy.

        Directories written for the next release are excluded, since that job may still be running or be resumed.
        """
        if keep < 1:
            raise ValueError("At least the latest release must be kept.")
        latest_no = self.latest().number
        referenced = {
            (name, path.partition("/")[0])
            for release_no in range(max(latest_no - keep, 0) + 1, latest_no + 1)
            for name, entry in self.release(release_no).tables.items()
            for path in entry.folders
        }
        return [
            f"{self.root}/{name}/{load_dir}"
            for name in self.folder.names_in(".")
            for load_dir in self.folder.names_in(name)
            if (match := _LOAD_DIR_PATTERN.fullmatch(load_dir))
            and int(match[1]) <= latest_no
            and (name, load_dir) not in referenced
        ]


@dataclass
class Release:
    """A snapshot of all tables in a store, with metadata on how it was produced."""

    store: TableStore
    number: int
    tables: dict[str, StoredTable]
    notes: dict

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read a table. `predicate` may also reference partition columns, which enables partition pruning."""
        df = self.scan(name) if predicate is None else self.scan(name).filter(predicate)
        return df.drop("load_no", *self.tables[name].partition_columns)

    def scan(self, name: str, written_since: int = 0) -> DataFrame:
        """Read a table with its partition columns and `load_no`, the number of the release that added each row.

        Args:
            written_since: Skip directories written before this release number.
        """
        return self.scan_files(name, written_since).drop("stored_in")

    def scan_files(self, name: str, written_since: int = 0) -> DataFrame:
        """Read a table like `scan`, adding each row's relative file path as `stored_in`."""
        if name not in self:
            raise KeyError(
                f"Release {self.number} of {self.store.root} has no table {name}."
            )
        spark = self.store.spark
        entry = self.tables[name]
        base_path = f"{self.store.root}/{name}"
        # Only compacted files store `load_no` as a physical column.
        schema = StructType.fromJson(entry.schema).add("load_no", "integer")
        paths = [
            f"{base_path}/{path}"
            for path in entry.folders
            if int(_LOAD_DIR_PATTERN.match(path)[1]) >= written_since
        ]
        if not paths:
            return empty_table(spark, schema.add("stored_in", "string"))
        df = (
            spark.read.schema(schema.add("load", "string"))
            .option("basePath", base_path)
            .parquet(*paths)
        )
        load_no = coalesce("load_no", substring_index("load", "-", 1).cast("int"))
        file_path = substring_index(
            "_metadata.file_path", "/", -len(entry.partition_columns) - 2
        )
        return df.withColumns({"load_no": load_no, "stored_in": file_path}).drop("load")

    def mark(self, name: str, watermark_name: str) -> str | None:
        return self.tables[name].marks.get(watermark_name) if name in self else None


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until `publish`."""

    def create_if_missing(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        partitioning = partitioning or {}
        if name not in self:
            empty_df = empty_table(self.store.spark, schema).withColumns(
                dict(partitioning)
            )
            self.tables[name] = StoredTable(
                _normalize_schema(empty_df), list(partitioning), folders=[]
            )

    def append(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append rows to a table, creating it if needed. Small loads are compacted once it exceeds `MAX_LOADS`.

        Args:
            rebalance: Whether to shuffle by the partition columns. Not needed for rows read from the table's own files.
        """
        new_entry = self._write(name, df, partitioning or {}, rebalance)
        if name in self:
            old_entry = self.tables[name]
            if (old_entry.schema, old_entry.partition_columns) != (
                new_entry.schema,
                new_entry.partition_columns,
            ):
                raise ValueError(
                    f"The new rows do not have the columns of the stored table {name}."
                )
            if (
                Release(self.store, self.number, {name: new_entry}, {})
                .read(name)
                .isEmpty()
            ):
                return
            new_entry = replace(
                old_entry, folders=old_entry.folders + new_entry.folders
            )
        self.tables[name] = new_entry
        self._combine_small_loads(name)

    def replace(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Overwrite a table with `df`, which may be derived from the table itself."""
        self.tables[name] = self._write(name, df, partitioning or {})

    def leave_out(self, *names: str) -> None:
        """Drop tables from this release if they exist. Earlier releases are unaffected."""
        for name in names:
            self.tables.pop(name, None)

    def leave_out_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Remove the given files or directories from a table's manifest entry and return a `scan` of their rows."""
        entry, excluded = self.tables[name], set(files)
        parents = {
            str(parent) for path in excluded for parent in PurePosixPath(path).parents
        }

        def list_remaining_paths(path: str) -> list[str]:
            if path not in parents:
                return [] if path in excluded else [path]
            children = self.store.folder.names_in(f"{name}/{path}")
            return [
                subpath
                for child in children
                for subpath in list_remaining_paths(f"{path}/{child}")
            ]

        self.tables[name] = replace(
            entry,
            folders=[
                subpath
                for path in entry.folders
                for subpath in list_remaining_paths(path)
            ],
        )
        return Release(
            self.store,
            self.number,
            {name: replace(entry, folders=sorted(excluded))},
            {},
        ).scan(name)

    def set_mark(self, name: str, watermark_name: str, value: str) -> None:
        """Set a watermark. It is committed atomically with the table's data, so it can never get ahead of it."""
        entry = self.tables[name]
        self.tables[name] = replace(entry, marks={**entry.marks, watermark_name: value})

    def publish(self) -> Release:
        manifest = {
            "notes": self.notes,
            "tables": {name: asdict(entry) for name, entry in self.tables.items()},
        }
        try:
            self.store.folder.create_json(_release_file(self.number), manifest)
        except FileExistsError as error:
            raise StaleDraftError(
                f"{self.store.root} already has a release {self.number}."
            ) from error
        return Release(self.store, self.number, dict(self.tables), dict(self.notes))

    def _write(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning,
        rebalance: bool = True,
    ) -> StoredTable:
        if partitioning:
            df = df.withColumns(dict(partitioning))
        if partitioning and rebalance:
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
            df = df.hint("rebalance", *partitioning)
        load_dir = f"load={self.number}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partitioning).parquet(
            f"{self.store.root}/{name}/{load_dir}"
        )
        return StoredTable(_normalize_schema(df), list(partitioning), [load_dir])

    def _combine_small_loads(self, name: str) -> None:
        paths_by_load = defaultdict(list)
        for path in self.tables[name].folders:
            paths_by_load[path.partition("/")[0]].append(path)
        if len(paths_by_load) <= MAX_LOADS:
            return

        def get_total_bytes(paths: list[str]) -> int:
            return sum(self.store.folder.bytes_in(f"{name}/{path}") for path in paths)

        small_loads = sorted(paths_by_load.values(), key=get_total_bytes)[
            : len(paths_by_load) // 2 + 1
        ]
        df = self.leave_out_files(
            name, [path for paths in small_loads for path in paths]
        )
        remaining = self.tables[name]
        partitioning = {column: col(column) for column in remaining.partition_columns}
        compacted = self._write(
            name, df if partitioning else df.hint("rebalance"), partitioning
        )
        self.tables[name] = replace(
            remaining, folders=remaining.folders + compacted.folders
        )


def _release_file(release_no: int) -> str:
    return f"{RELEASES_DIR}/{release_no:010d}.json"


def _normalize_schema(df: DataFrame) -> dict:
    """Reduce the schema to names and types, since nullability and metadata vary with the query plan."""
    return StructType(
        [StructField(column.name, column.dataType) for column in df.schema]
    ).jsonValue()
