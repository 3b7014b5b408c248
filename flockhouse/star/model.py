"""The star schema used by reports: ten tables accessed by name, read from storage or derived from the raw layer."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from flockhouse.conventions import DEFAULT_AS_OF, DEFAULT_CONVENTIONS, Conventions
from flockhouse.functions.dates import to_date_key, year_and_week
from flockhouse.operators.loads import MONTH_PARTITION, STORAGE_COLUMNS, months_between
from flockhouse.operators.skew import skew_join
from flockhouse.schema.raw import RAW_TABLES
from flockhouse.schema.star import STAR_TABLES
from flockhouse.sources.raw import RawLayer, TableTransform
from flockhouse.sources.store import Release, TableStore
from flockhouse.star import dimensions, facts, meetings


class Star:
    """A star schema with its raw layer and reporting date. Access tables by name, as in `star["dim_member"]`.

    Tables are read from `stored` if it is given. Otherwise each is a lazy query over the raw layer, so a report
    computes only the tables and columns that it uses.

    Attributes:
        participation: Class and initiative participation, if it has been precomputed for reuse across reports.
    """

    participation: DataFrame | None = None

    def __init__(
        self,
        raw: RawLayer,
        as_of: date,
        conventions: Conventions = DEFAULT_CONVENTIONS,
        stored: Release | None = None,
    ):
        self.spark = raw.spark
        self.raw = raw
        self.as_of = as_of
        self.conventions = conventions
        self._source = stored.scan if stored else self.build
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name).drop(*STORAGE_COLUMNS)

    def dated(
        self,
        name: str,
        since: date = date.min,
        until: date = date.max,
        key: str = "date_key",
    ) -> DataFrame:
        """Return a fact table's rows from `since` to `until` inclusive, limited to the calendar's date range."""
        start_date = max(since, self.conventions.first_day)
        end_date = min(until, self.conventions.last_day)
        df = self._open(name).filter(
            col(key).between(to_date_key(start_date), to_date_key(end_date))
        )
        if MONTH_PARTITION in df.columns:
            df = df.filter(months_between(start_date, end_date))
        return df.drop(*STORAGE_COLUMNS)

    def build(self, name: str) -> DataFrame:
        """Compute a table from the raw layer and this star's dimensions."""
        return _TABLE_BUILDERS[name](self)

    def replacing(self, **tables: DataFrame) -> "Star":
        """Return a view of this star with the given tables overridden."""
        return self._view(
            self.raw, lambda name: tables[name] if name in tables else self._open(name)
        )

    def mapped(self, transform: TableTransform) -> "Star":
        """Return a view of this star that lazily applies `transform` to each star table and raw table."""
        return self._view(
            self.raw.mapped(transform),
            lambda name: transform(STAR_TABLES[name], self._open(name)),
        )

    def focused_on(
        self, keys_df: DataFrame, key: Literal["member_key", "event_key"]
    ) -> "Star":
        """Return a star whose attendance is guaranteed complete only for the members or meetings in `keys_df`.

        If the fact table has yet to be derived, other attendance records are filtered out before the expensive
        deduplication step. Otherwise the table is used unchanged, so the caller must still apply its own filter.
        """
        if self._source != self.build or "fact_cg_attendance" in self._opened:
            return self
        join_key = {"member_key": "att_user_key", "event_key": "att_event_key"}[key]
        attendance = skew_join(
            self.raw["raw_attendance"],
            keys_df.select(key).toDF(join_key),
            join_key,
            "left_semi",
        )
        return self.replacing(
            fact_cg_attendance=meetings.fact_cg_attendance(attendance, self.meetings)
        )

    def year_and_week(self) -> list[Column]:
        """Return the grouping columns for weekly reports."""
        return year_and_week(self.conventions.iso_week_years)

    @cached_property
    def meetings(self) -> DataFrame:
        """All cell-group meetings in the raw layer, including those rejected from the fact tables."""
        return meetings.cell_group_meetings(
            self.raw["raw_events"], self["dim_cell_group"]
        )

    @cached_property
    def joinings(self) -> DataFrame:
        """All cell-group membership records."""
        return dimensions.cell_group_memberships(
            self.raw["raw_group_membership"], self["dim_cell_group"]
        )

    def create_views(self) -> None:
        """Register each star table and raw table as a temporary view of the same name for `spark.sql`."""
        for layer, table_names in ((self, STAR_TABLES), (self.raw, RAW_TABLES)):
            for name in table_names:
                layer[name].createOrReplaceTempView(name)

    def provenance(self) -> dict:
        """Return the release metadata that `open_warehouse` needs to restore this star."""
        return {
            "raw_location": self.raw.location,
            "raw_release_no": self.raw.release_no,
            "as_of": self.as_of.isoformat(),
            "conventions": asdict(self.conventions),
        }

    def _view(self, raw: RawLayer, source: Callable[[str], DataFrame]) -> "Star":
        star = Star(raw, self.as_of, self.conventions)
        star._source = source
        return star

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._source(name))
        return self._opened[name]


_TABLE_BUILDERS: dict[str, Callable[[Star], DataFrame]] = {
    "dim_date": lambda star: dimensions.dim_date(star.spark, star.conventions),
    "dim_congregation": lambda star: dimensions.dim_congregation(star.spark),
    "dim_member": lambda star: dimensions.dim_member(
        star.raw["raw_users"],
        star.raw["raw_group_membership"],
        star.raw["raw_groups"],
        star.as_of,
        star.conventions,
    ),
    "dim_cell_group": lambda star: dimensions.dim_cell_group(star.raw["raw_groups"]),
    "fact_cg_attendance": lambda star: meetings.fact_cg_attendance(
        star.raw["raw_attendance"], star.meetings
    ),
    "fact_cg_submission": lambda star: meetings.fact_cg_submission(star.meetings),
    "fact_decisions": lambda star: facts.fact_decisions(
        star.raw["raw_new_decisions"], star["dim_member"]
    ),
    "fact_discipleship": lambda star: facts.fact_discipleship(
        star.raw["raw_discipleship_completion"]
    ),
    "fact_celebration_attendance": lambda star: facts.fact_celebration_attendance(
        star.raw["raw_checkin_attendance"],
        star.raw["raw_checkin_events"],
        star.conventions,
    ),
    "fact_serving": lambda star: facts.fact_serving(star.raw["raw_serving_attendance"]),
}


def derive_star(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> Star:
    """Return a star whose tables are derived lazily from the raw layer in `raw_dir`."""
    return Star(RawLayer.open(spark, raw_dir), as_of)


def open_warehouse(spark: SparkSession, root: str) -> Star:
    """Open the star published in `root` by the latest refresh, with the raw layer and date it was built from."""
    release = TableStore(spark, root).latest()
    if "star" not in release.notes:
        raise FileNotFoundError(f"No refresh has published a warehouse in {root}.")
    metadata = release.notes["star"]
    if metadata["raw_location"] is None:
        raise ValueError(
            f"The warehouse in {root} was built straight from a database. Land the raw layer first."
        )
    raw = RawLayer.open(spark, metadata["raw_location"], metadata["raw_release_no"])
    return Star(
        raw,
        date.fromisoformat(metadata["as_of"]),
        Conventions(**metadata["conventions"]),
        release,
    )
