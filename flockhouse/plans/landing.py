"""Batch job that lands the source extracts, unchanged, in the raw layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flockhouse.operators.loads import replace_all
from flockhouse.operators.tables import seed_table
from flockhouse.schema.model import Table
from flockhouse.schema.raw import RAW_TABLES
from flockhouse.session import (
    run_in_parallel,
    rebind_to_session,
    clone_session_with_config,
)
from flockhouse.sources.raw import RawLayer, extract_path, scan_extract
from flockhouse.sources.store import Release, TableStore

LANDING_STATS_TABLE = "landing_account"
_LANDING_STATS_SCHEMA = "table_name string, column_count int, row_count bigint, distinct_rows bigint, null_cells bigint"


class LandingError(ValueError):
    """An extract violates its declared schema or constraints. Nothing was published."""


def open_validated_extracts(spark: SparkSession, extracts_dir: str) -> RawLayer:
    """Open the extracts in `extracts_dir`. Reading one fails if a declared column is missing or has the wrong type."""

    def validate_and_scan(table: Table) -> DataFrame:
        actual_types = dict(
            spark.read.parquet(extract_path(extracts_dir, table)).dtypes
        )
        for field in table.fields:
            expected_type = field.data_type.simpleString()
            if actual_types.get(field.name) != expected_type:
                actual_type = actual_types.get(field.name, "missing")
                raise LandingError(
                    f"{table.name}.{field.name} should be {expected_type} but is {actual_type}."
                )
        return scan_extract(spark, extracts_dir, table)

    return RawLayer(spark, validate_and_scan, extracts_dir)


def land_raw_layer(source: RawLayer, target: TableStore) -> Release:
    """Copy all twelve tables and publish them in one release, replacing any previously landed data.

    Raises:
        LandingError: A required column contains a null, or a primary key is duplicated.
    """
    spark, draft = target.spark, target.draft()
    # Spark's default encoding does not tell other readers which timestamps are timezone-aware.
    write_session = clone_session_with_config(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )

    def land_table(table: Table) -> tuple:
        replace_all(draft, table, rebind_to_session(write_session, source[table.name]))
        return _validate_and_profile(draft.read(table.name), table)

    stats = run_in_parallel(
        spark, *(partial(land_table, table) for table in RAW_TABLES.values())
    )
    draft.replace(LANDING_STATS_TABLE, seed_table(spark, stats, _LANDING_STATS_SCHEMA))
    return draft.publish()


def read_landing_stats(release: Release) -> DataFrame:
    """Read each landed table's column, row, distinct row and null counts, as measured on the stored copy."""
    return release.read(LANDING_STATS_TABLE)


def _validate_and_profile(df: DataFrame, table: Table) -> tuple:
    """Check constraints and return the stats row. A primary key implies distinct rows, so only it is shuffled."""
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({name})" for name in table.columns)
    ).first()
    null_counts = {
        name: row_count - count
        for name, count in zip(table.columns, non_null_counts, strict=True)
    }
    for name in table.required_columns:
        if null_counts[name]:
            raise LandingError(
                f"{table.name}.{name} holds a null in {null_counts[name]} of {row_count} rows."
            )

    distinct_count = (
        df.select(*table.key if table.has_primary_key else table.columns)
        .distinct()
        .count()
    )
    if table.has_primary_key and distinct_count < row_count:
        raise LandingError(f"{table.name} repeats a value of {', '.join(table.key)}.")
    return (
        table.name,
        len(table.fields),
        row_count,
        distinct_count,
        sum(null_counts.values()),
    )
