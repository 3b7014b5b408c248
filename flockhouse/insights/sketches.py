"""Sketch-based distinct counts and quantiles, whose exact values would require a row per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from flockhouse.functions.congregations import congregation_label
from flockhouse.functions.dates import year_from_key, year_and_month
from flockhouse.insights.activity import get_activities
from flockhouse.reports.cell_groups import attendance_totals
from flockhouse.reports.common import filter_with_congregation
from flockhouse.sources.store import Release, TableStore
from flockhouse.star.model import Star

MONTHLY_REACH = "monthly_reach"

# 2^15 registers: at most 32 KiB a month, and a standard error of 0.6%.
SKETCH_BITS = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def store_monthly_reach(star: Star, store: TableStore) -> Release:
    """Publish one row per month with its activity count and a HyperLogLog sketch of its member keys."""
    by_month = get_activities(star).groupBy(*year_and_month())
    sketch = hll_sketch_agg("member_key", SKETCH_BITS)
    draft = store.draft()
    draft.replace(
        MONTHLY_REACH,
        by_month.agg(count("*").alias("activities"), sketch.alias("people")),
    )
    return draft.publish()


def reach_by_period(monthly_reach: DataFrame) -> DataFrame:
    """Roll up the monthly rows into activity counts and approximate distinct people per month, year and 'all'."""
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        col("year").cast("string"),
        lit("all"),
    )
    return (
        monthly_reach.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("activities").alias("activities"),
            hll_sketch_estimate(hll_union_agg("people")).alias("approx_people"),
        )
    )


def approx_attendance_quantiles(star: Star) -> DataFrame:
    """Estimate the quartiles of per-person attendance rates, by year and the cell group's congregation."""
    rates = (
        star.dated("fact_cg_attendance")
        .groupBy("cg_key", year_from_key().alias("year"), "member_key")
        .agg(*attendance_totals())
        .join(filter_with_congregation(star["dim_cell_group"]), "cg_key")
        .groupBy("congregation_key", "year", "member_key")
        .agg((F.sum("total_attended") * 100.0 / F.sum("total_records")).alias("rate"))
    )
    quartiles = percentile_approx("rate", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        rates.groupBy(congregation_label(), "year")
        .agg(count("*").alias("people"), quartiles.alias("quartiles"))
        .withColumns(
            {name: col("quartiles")[index] for index, name in enumerate(QUARTILES)}
        )
        .drop("quartiles")
    )
