"""Cell group hierarchies: zone rollups and leadership oversight chains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, grouping, when

from flockhouse.functions.dates import year_from_key
from flockhouse.functions.logic import first_match
from flockhouse.functions.measures import sum_columns
from flockhouse.operators.graphs import find_roots
from flockhouse.operators.skew import skew_join
from flockhouse.reports.cell_groups import (
    ATTENDANCE_TOTALS,
    attendance_rate,
    attendance_totals,
)
from flockhouse.star.dimensions import latest_membership_value
from flockhouse.star.model import Star

LEVELS = ("district", "zone", "subzone")


def cg_hierarchy_rollup(star: Star) -> DataFrame:
    """Roll up yearly attendance to subzone, zone, district and church level, for drill-down.

    Columns below a row's `level` are null. The fact table is pre-aggregated to one row per person, group and year
    before it is expanded into the four grouping sets.
    """
    member_totals = (
        star.dated("fact_cg_attendance")
        .groupBy(year_from_key().alias("year"), "cg_key", "member_key")
        .agg(*attendance_totals(), bool_or(col("attended") == 1).alias("was_present"))
        .join(star["dim_cell_group"], "cg_key")
    )
    grouping_sets = [["year", *LEVELS[:depth]] for depth in range(len(LEVELS) + 1)]
    level = first_match(
        ((grouping(name) == 0, name) for name in reversed(LEVELS)), default="church"
    )
    return (
        member_totals.groupingSets(grouping_sets, "year", *LEVELS)
        .agg(
            level.alias("level"),
            *sum_columns(*ATTENDANCE_TOTALS),
            count_distinct(when(col("was_present"), col("member_key"))).alias(
                "unique_attendees"
            ),
        )
        .select(
            "year",
            "level",
            *LEVELS,
            *ATTENDANCE_TOTALS,
            "unique_attendees",
            attendance_rate(),
        )
    )


def cg_oversight_chain(star: Star) -> DataFrame:
    """Return each cell group's parent, root and depth in the oversight hierarchy.

    A group's parent is the cell group its leader joined most recently, excluding groups they lead. If the chain
    reaches a cycle (leaders who oversee each other), the root is null and `reaches_cycle` is true.
    """
    parent_groups = (
        star.joinings.filter(~col("member_key").eqNullSafe(col("leader_member_key")))
        .groupBy(col("member_key").alias("leader_member_key"))
        .agg(latest_membership_value("cg_key").alias("parent"))
    )
    groups = skew_join(
        star["dim_cell_group"], parent_groups, "leader_member_key", "left"
    )
    return find_roots(groups.select(col("cg_key").alias("node"), "parent")).select(
        col("node").alias("cg_key"),
        col("parent").alias("parent_cg_key"),
        col("root").alias("root_cg_key"),
        "depth",
        col("root").isNull().alias("reaches_cycle"),
    )
