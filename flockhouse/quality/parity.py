"""Parity checks between a legacy dashboard and its replacement before cutover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, greatest, lit

from flockhouse.functions.logic import any_of, first_match
from flockhouse.operators.tables import union_by_name
from flockhouse.star.model import Star


def diff_reports(
    old_report: DataFrame, new_report: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys on which two reports with the same columns differ.

    Each non-key column appears twice, as `old_<name>` and `new_<name>`. `difference` is 'missing' if only the old
    report has the key, 'extra' if only the new one has it, 'repeated' if it is duplicated in either, and otherwise
    'changed'. Comparisons are null-safe for both keys and measures.
    """
    measures = [name for name in new_report.columns if name not in key]
    paired_columns = [f"{side}_{name}" for name in measures for side in ("old", "new")]

    def tag_with_side(report: DataFrame, side: str) -> DataFrame:
        prefixed_measures = (col(name).alias(f"{side}_{name}") for name in measures)
        return report.select(*key, *prefixed_measures, lit(True).alias(f"_in_{side}"))

    difference = first_match(
        [
            (col("_new_rows") == 0, "missing"),
            (col("_old_rows") == 0, "extra"),
            (greatest("_old_rows", "_new_rows") > 1, "repeated"),
            (
                any_of(~equal_null(f"old_{name}", f"new_{name}") for name in measures),
                "changed",
            ),
        ]
    )
    return (
        union_by_name(
            [tag_with_side(old_report, "old"), tag_with_side(new_report, "new")]
        )
        .groupBy(*key)
        .agg(
            count("_in_old").alias("_old_rows"),
            count("_in_new").alias("_new_rows"),
            *(F.max(name).alias(name) for name in paired_columns),
        )
        .select(*key, *paired_columns, difference.alias("difference"))
        .filter(col("difference").isNotNull())
    )


def attendance_parity(star: Star, old_report: DataFrame) -> DataFrame:
    """Compare an exported report of `attended` per `cg_key`, `year` and `week_of_year` against the star schema."""
    weekly = star.dated("fact_cg_attendance").groupBy("cg_key", *star.year_and_week())
    new_report = weekly.agg(F.sum("attended").alias("attended"))
    return diff_reports(old_report, new_report, ["cg_key", "year", "week_of_year"])
