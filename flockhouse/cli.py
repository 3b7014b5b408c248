"""The jobs on the command line. Any failure gives a non-zero exit status, for the scheduler to alert on."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from flockhouse.catalog import REPORTS
from flockhouse.conventions import DEFAULT_CONVENTIONS, Conventions
from flockhouse.functions.dates import local_date
from flockhouse.insights.duplicates import merge_duplicate_members
from flockhouse.plans import api_sync
from flockhouse.plans.dashboards import (
    PILLARS,
    dashboard_summary,
    publish_dashboards,
    read_published_reports,
)
from flockhouse.plans.exchange import export_for_reporting, export_star
from flockhouse.plans.landing import (
    open_validated_extracts,
    land_raw_layer,
    read_landing_stats,
)
from flockhouse.plans.late_submissions import merge_late_submissions
from flockhouse.plans.refresh import (
    Mode,
    RefreshRefused,
    install_warehouse,
    refresh_warehouse,
)
from flockhouse.plans.summaries import table_summary
from flockhouse.quality.parity import diff_reports
from flockhouse.quality.validation import VALIDATIONS
from flockhouse.schema.star import STAR_TABLES
from flockhouse.session import build_session
from flockhouse.sources.database import Database
from flockhouse.sources.raw import RawLayer
from flockhouse.sources.store import StaleDraftError, TableStore
from flockhouse.star.attendance_loads import load_attendance_from_watermark
from flockhouse.star.model import Star, derive_star, open_warehouse
from flockhouse.star.second_feed import with_second_feed
from flockhouse.streaming.attendance import stream_attendance, with_live_attendance
from flockhouse.streaming.checkins import stream_checkin_fact, stream_weekly_checkins
from flockhouse.streaming.deliveries import Landing, run_with_restart_on_landing

log = logging.getLogger("flockhouse")

MAX_DISPLAY_ROWS = 50

# The arguments that several commands share, with their help.
_LOCATION_HELP = {
    "source": "a folder of <table>.parquet extracts, or a JDBC URL",
    "raw": "the raw layer: landed, or a folder of extracts",
    "warehouse": "the folder of the star",
    "target": "the folder to publish to",
    "store": "a folder that a job publishes to",
    "landing": "the folder in which new files appear",
    "url": "the JDBC URL of the database",
}


def land(spark: SparkSession, options: Namespace) -> None:
    """Copy the source's twelve tables into the raw layer."""
    if options.source.startswith("jdbc:"):
        source = _build_database(spark, options.source, options).raw_layer()
    else:
        source = open_validated_extracts(spark, options.source)
    _show(read_landing_stats(land_raw_layer(source, TableStore(spark, options.target))))


def install(spark: SparkSession, options: Namespace) -> None:
    """Create an empty warehouse with its calendar and congregations."""
    install_warehouse(TableStore(spark, options.warehouse), _build_conventions(options))


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Bring the star up to date, validate it and publish it."""
    release = refresh_warehouse(
        RawLayer.open(spark, options.raw),
        TableStore(spark, options.warehouse),
        options.as_of or _get_current_date(spark, options.time_zone),
        options.mode,
        all_sources=options.all_sources,
        strict=options.strict,
        run_id=options.run_id,
        conventions=_build_conventions(options),
    )
    _show(table_summary(release))
    for check in VALIDATIONS:
        _show(release.read(check.__name__))


def top_up(spark: SparkSession, options: Namespace) -> None:
    """Add the register lines that were synced since the last load, without reading any older ones."""
    draft = TableStore(spark, options.warehouse).draft()
    load_attendance_from_watermark(draft, derive_star(spark, options.raw))
    draft.publish()


def merge_late(spark: SparkSession, options: Namespace) -> None:
    """Update the meeting fact with registers that were submitted late."""
    merge_late_submissions(
        RawLayer.open(spark, options.raw), TableStore(spark, options.warehouse)
    )


def sync(spark: SparkSession, options: Namespace) -> None:
    """Store the API responses as typed records, and apply them to the people table."""
    raw = RawLayer.open(spark, options.raw)
    target = TableStore(spark, options.target)
    api_sync.store_api_records(raw["raw_api_json"], target)
    api_sync.seed_people(raw["raw_users"], target)
    api_sync.apply_person_records(raw["raw_api_json"], target)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Store the dashboard reports."""
    target = TableStore(spark, options.target)
    _show(
        dashboard_summary(
            publish_dashboards(
                _load_star(spark, options), target, options.pillar or PILLARS
            )
        )
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of one report, or store all of it."""
    _save_or_show(
        REPORTS[options.name](_load_star(spark, options)), options.name, options
    )


def compare(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows on which an old dashboard differs from its replacement, or store all of them."""
    new = REPORTS[options.name](_load_star(spark, options))
    differences = diff_reports(spark.read.parquet(options.old), new, options.key)
    _save_or_show(differences, f"{options.name}_differences", options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of a Spark SQL query over the star and the raw tables."""
    _load_star(spark, options).create_views()
    _show(spark.sql(options.query))


def export(spark: SparkSession, options: Namespace) -> None:
    """Copy star tables, with all their rows, to a relational database."""
    star = open_warehouse(spark, options.warehouse)
    export_star(
        star, _build_database(spark, options.url, options), options.table or STAR_TABLES
    )


def deliver(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboards, and send them and the star, under its declared rules, to the reporting database."""
    star = open_warehouse(spark, options.warehouse)
    target = TableStore(spark, options.target)
    reports = read_published_reports(publish_dashboards(star, target))
    _show(
        export_for_reporting(
            star, reports, _build_database(spark, options.url, options), target
        )
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from files as they land."""
    landing = Landing(options.landing, options.max_files, options.poll_every)
    target = TableStore(spark, options.target)

    def start(raw: RawLayer) -> StreamingQuery:
        if options.table == "attendance":
            return stream_attendance(
                landing, raw["raw_events"], raw["raw_groups"], target
            )
        job = (
            stream_checkin_fact
            if options.table == "checkins"
            else stream_weekly_checkins
        )
        return job(
            landing, raw["raw_checkin_events"], target, _build_conventions(options)
        )

    run_with_restart_on_landing(lambda: RawLayer.open(spark, options.raw), start)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a store that its recent releases no longer need."""
    for folder in TableStore(spark, options.store).unused_folders(options.keep):
        print(folder)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="flockhouse",
        description="A church membership and attendance warehouse on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Namespace], None], *places: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for place in places:
            added.add_argument(place, help=_LOCATION_HELP[place])
        return added

    _add_database_options(command(land, "source", "target"))
    _add_convention_options(command(install, "warehouse"))

    added = _add_convention_options(command(refresh, "raw", "warehouse"))
    added.add_argument(
        "--as-of", type=date.fromisoformat, help="the reporting date (default: today)"
    )
    added.add_argument("--mode", type=Mode, choices=Mode, default=Mode.FULL)
    added.add_argument(
        "--all-sources",
        action="store_true",
        help="take in the synced people and the second feed",
    )
    added.add_argument(
        "--strict", action="store_true", help="publish nothing if any row is faulty"
    )
    added.add_argument(
        "--run-id", help="a name for the run; repeat it to resume after a stop"
    )

    command(top_up, "raw", "warehouse")
    command(merge_late, "raw", "warehouse")
    command(sync, "raw", "target")

    added = _add_star_options(command(publish, "warehouse", "target"))
    added.add_argument(
        "--pillar",
        action="append",
        choices=PILLARS,
        help="may be repeated (default: all)",
    )

    _add_report_options(command(report, "warehouse"))

    added = _add_report_options(command(compare, "warehouse"))
    added.add_argument(
        "old", help="the old dashboard's rows as Parquet, with the report's columns"
    )
    added.add_argument(
        "--key", nargs="+", required=True, help="the columns that identify a row"
    )

    added = _add_star_options(command(sql, "warehouse"))
    added.add_argument(
        "query",
        help="names tables as they are declared, such as dim_member or raw_users",
    )

    added = _add_database_options(command(export, "warehouse", "url"))
    added.add_argument(
        "--table",
        action="append",
        choices=STAR_TABLES,
        help="may be repeated (default: all)",
    )

    _add_database_options(command(deliver, "warehouse", "target", "url"))

    added = _add_convention_options(command(stream, "raw", "landing", "target"))
    added.add_argument("table", choices=("attendance", "checkins", "weekly-checkins"))
    added.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )
    added.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: catch up, then end)",
    )

    added = command(unused, "store")
    added.add_argument(
        "--keep",
        type=int,
        default=7,
        help="the number of releases to keep readable (default: 7)",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.job(SparkSession.getActiveSession() or build_session(), options)
    except RefreshRefused as refusal:
        _show(refusal.audit)
        log.error("%s", refusal)
        return 1
    except (AnalysisException, FileNotFoundError, StaleDraftError, ValueError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _add_convention_options(parser: ArgumentParser) -> ArgumentParser:
    defaults = DEFAULT_CONVENTIONS
    parser.add_argument(
        "--first-year", type=int, default=defaults.first_year, help="of the calendar"
    )
    parser.add_argument(
        "--last-year", type=int, default=defaults.last_year, help="of the calendar"
    )
    parser.add_argument(
        "--time-zone",
        default=defaults.time_zone,
        help="in which check-ins get their date",
    )
    parser.add_argument(
        "--iso-week-years",
        action="store_true",
        help="pair week numbers with the ISO year",
    )
    parser.add_argument(
        "--complete-age-bands", action="store_true", help="add a band for ages 51 to 65"
    )
    return parser


def _build_conventions(options: Namespace) -> Conventions:
    return Conventions(
        **{field.name: getattr(options, field.name) for field in fields(Conventions)}
    )


def _get_current_date(spark: SparkSession, time_zone: str) -> date:
    return spark.range(1).select(local_date(current_timestamp(), time_zone)).first()[0]


def _add_star_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--live-attendance",
        metavar="FOLDER",
        help="use the attendance that a stream keeps there",
    )
    parser.add_argument(
        "--second-feed",
        action="store_true",
        help="include what only the second feed records",
    )
    parser.add_argument(
        "--merge-duplicates",
        action="store_true",
        help="count people registered twice once",
    )
    return parser


def _load_star(spark: SparkSession, options: Namespace) -> Star:
    star = open_warehouse(spark, options.warehouse)
    if options.live_attendance:
        star = with_live_attendance(star, TableStore(spark, options.live_attendance))
    if options.second_feed:
        star = with_second_feed(star)
    return merge_duplicate_members(star) if options.merge_duplicates else star


def _add_database_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--properties",
        type=Path,
        metavar="FILE",
        help="JDBC properties, such as the user, as JSON",
    )
    parser.add_argument("--schema", help="the database schema that holds the tables")
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="the most to open per table",
    )
    return parser


def _build_database(spark: SparkSession, url: str, options: Namespace) -> Database:
    properties = (
        json.loads(options.properties.read_text(encoding="utf-8"))
        if options.properties
        else {}
    )
    return Database(spark, url, properties, options.schema, options.connections)


def _add_report_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=f"one of: {', '.join(REPORTS)}"
    )
    parser.add_argument(
        "--store-in",
        metavar="FOLDER",
        help="publish the rows there instead of showing them",
    )
    return _add_star_options(parser)


def _save_or_show(rows: DataFrame, name: str, options: Namespace) -> None:
    if options.store_in:
        draft = TableStore(rows.sparkSession, options.store_in).draft()
        draft.replace(name, rows)
        draft.publish()
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
