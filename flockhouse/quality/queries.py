"""Entry points for data quality checks on a raw layer and its star schema.

The validations check the star schema stored in `warehouse` against the raw layer in `raw_dir`. If no warehouse is
given, they check the star schema derived from that raw layer.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flockhouse.conventions import DEFAULT_AS_OF
from flockhouse.operators.loads import replace_all
from flockhouse.quality import rejects, sync_runs, validation
from flockhouse.schema.star import STAR_TABLES
from flockhouse.session import cut_lineage, run_in_parallel
from flockhouse.sources.store import TableStore
from flockhouse.star.model import Star, derive_star


def validate_row_counts(
    spark: SparkSession, raw_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile row counts between the raw layer and the star schema."""
    facts = (
        "fact_decisions",
        "fact_discipleship",
        "fact_celebration_attendance",
        "fact_serving",
    )
    return validation.validate_row_counts(
        _get_star(spark, raw_dir, warehouse, "dim_member", "dim_cell_group", *facts)
    )


def validate_orphans(
    spark: SparkSession, raw_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count fact rows that have no matching dimension row."""
    return validation.validate_orphans(_get_star(spark, raw_dir, warehouse))


def validate_congregation_distribution(
    spark: SparkSession, raw_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sanity-check the distribution across congregations."""
    return validation.validate_congregation_distribution(
        _get_star(spark, raw_dir, warehouse)
    )


def validate_attendance_reconciliation(
    spark: SparkSession, raw_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Check that every raw attendance row missing from the attendance fact table is accounted for."""
    return validation.validate_attendance_reconciliation(
        _get_star(spark, raw_dir, warehouse, "fact_cg_attendance")
    )


def audit_sync_runs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report failed responses, duplicate responses and missing pages for each daily sync run."""
    return sync_runs.audit_sync_runs(derive_star(spark, raw_dir))


def rejects_by_reason(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the source rows rejected from the cell-group fact tables, by reason."""
    return rejects.rejects_by_reason(derive_star(spark, raw_dir))


def _get_star(
    spark: SparkSession, raw_dir: str, warehouse: str | None, *table_names: str
) -> Star:
    """Load the stored star, or derive one and materialise `table_names` so Spark does not just count their sources."""
    star = derive_star(spark, raw_dir)
    if warehouse:
        return Star(
            star.raw, DEFAULT_AS_OF, stored=TableStore(spark, warehouse).latest()
        )
    if not table_names:
        return star
    draft = TableStore.at_or_scratch(spark).draft()
    run_in_parallel(
        spark,
        *(
            partial(replace_all, draft, STAR_TABLES[name], star[name])
            for name in table_names
        )
    )
    return star.replacing(**{name: draft.read(name) for name in table_names})
