"""The raw layer: source rows exactly as they were synced."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flockhouse.operators.loads import STORAGE_COLUMNS, SYNC_PARTITION, sync_month
from flockhouse.schema.model import Table
from flockhouse.schema.raw import ATTENDANCE, RAW_TABLES
from flockhouse.session import rebind_to_session, small_task_session
from flockhouse.sources.store import TableStore

TableTransform = Callable[[Table, DataFrame], DataFrame]


def extract_path(directory: str, table: Table) -> str:
    return f"{directory.rstrip('/')}/{table.name}.parquet"


def scan_extract(spark: SparkSession, directory: str, table: Table) -> DataFrame:
    """Read one extract, a Parquet file or directory, using its declared schema."""
    return spark.read.schema(table.schema).parquet(extract_path(directory, table))


class RawLayer:
    """Provides access to the raw tables by name, as in `raw["raw_users"]`.

    Each table is opened lazily and memoized, so everything built from one RawLayer reads the same files.

    Attributes:
        location, release_no: The source of the tables, as accepted by `open`. `location` is None for a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        scan: Callable[[Table], DataFrame],
        location: str | None,
        release_no: int = 0,
    ):
        self.spark = spark
        self.location = location
        self.release_no = release_no
        self._scan = scan
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, release_no: int | None = None
    ) -> "RawLayer":
        """Open a release of an ingested raw layer (the latest by default), or a plain directory of extracts."""
        store = TableStore(spark, location)
        release = store.latest() if release_no is None else store.release(release_no)

        def scan_with_session(session: SparkSession, table: Table) -> DataFrame:
            if release.number == 0:
                return scan_extract(session, store.root, table)
            return replace(release, store=TableStore(session, store.root)).scan(
                table.name
            )

        def scan(table: Table) -> DataFrame:
            if table != ATTENDANCE:
                return scan_with_session(spark, table)
            # Use small splits, as each task sorts its input to deduplicate. The split size survives rebinding.
            return rebind_to_session(
                spark, scan_with_session(small_task_session(spark), table)
            )

        return cls(spark, scan, store.root, release.number)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name).drop(*STORAGE_COLUMNS)

    def by_sync_month(self, name: str) -> DataFrame:
        """Return a synced table with its `sync_month`. On ingested tables, filtering on it prunes partitions."""
        df = self._open(name).drop("load_no")
        if SYNC_PARTITION in df.columns:
            return df
        return df.withColumn(SYNC_PARTITION, sync_month(RAW_TABLES[name].synced_by))

    def mapped(self, transform: TableTransform) -> "RawLayer":
        """Return a copy of this layer with `transform` applied to each table."""
        return RawLayer(
            self.spark,
            lambda table: transform(table, self[table.name]),
            self.location,
            self.release_no,
        )

    def replacing(self, **tables: DataFrame) -> "RawLayer":
        """Return a copy of this layer with the given tables overridden, e.g. by a nightly attendance batch."""

        def scan(table: Table) -> DataFrame:
            return (
                tables[table.name] if table.name in tables else self._open(table.name)
            )

        return RawLayer(self.spark, scan, self.location, self.release_no)

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._scan(RAW_TABLES[name]))
        return self._opened[name]
