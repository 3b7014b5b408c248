"""Infer households from who checks in whom, since the source does not record them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flockhouse.operators.graphs import connected_components
from flockhouse.operators.skew import skew_join
from flockhouse.session import cut_lineage
from flockhouse.star.model import Star

# Anyone who has checked in more distinct people than this is treated as front desk staff rather than a relative.
MAX_HOUSEHOLD_SIZE = 12


def checkin_family_circles(
    star: Star, max_household_size: int = MAX_HOUSEHOLD_SIZE
) -> DataFrame:
    """Return the family circle of each person who checked in, or was checked in by, someone else.

    A circle is a connected component of the check-in graph, and `circle_id` is its smallest `member_key`.
    """
    checkins = star.raw["raw_checkin_attendance"]
    pairs = checkins.select(
        col("ca_checked_in_by_user_key").alias("helper"),
        col("ca_user_key").alias("person"),
    )
    edges = cut_lineage(pairs.filter(col("helper") != col("person")).distinct())
    front_desk_staff = (
        edges.groupBy("helper").count().filter(col("count") > max_household_size)
    )
    family_edges = skew_join(edges, front_desk_staff, "helper", "left_anti").toDF(
        "a", "b"
    )
    return connected_components(family_edges).select(
        col("node").alias("member_key"),
        col("component").alias("circle_id"),
        col("size").alias("circle_size"),
    )
