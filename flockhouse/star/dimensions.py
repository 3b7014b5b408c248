"""Build the date, congregation, cell group and member dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    dayofweek,
    lit,
    max_by,
    month,
    quarter,
    struct,
    weekday,
    weekofyear,
    when,
    year,
)

from flockhouse import codes
from flockhouse.conventions import Conventions
from flockhouse.functions import dates
from flockhouse.functions.congregations import congregation_key_from_tag
from flockhouse.functions.logic import assign_band, first_match
from flockhouse.operators.tables import date_series, seed_table, map_to_table
from flockhouse.schema.star import DIM_CELL_GROUP, DIM_CONGREGATION, DIM_MEMBER

SATURDAY = 5


def dim_date(spark: SparkSession, conventions: Conventions) -> DataFrame:
    """Build one row per calendar day. `day_of_week` starts at 0 for Sunday."""
    return date_series(spark, conventions.first_day, conventions.last_day).select(
        dates.date_key("day").alias("date_key"),
        col("day").alias("full_date"),
        year("day").alias("year"),
        quarter("day").alias("quarter"),
        month("day").alias("month"),
        dates.padded_month_name("day").alias("month_name"),
        weekofyear("day").alias("week_of_year"),
        dayofmonth("day").alias("day_of_month"),
        dates.padded_day_name("day").alias("day_name"),
        (dayofweek("day") - 1).alias("day_of_week"),
        when(weekday("day") >= SATURDAY, "Weekend")
        .otherwise("Weekday")
        .alias("weekend_flag"),
    )


def dim_congregation(spark: SparkSession) -> DataFrame:
    rows = [
        (congregation.key, congregation.code, congregation.label)
        for congregation in codes.CONGREGATIONS
    ]
    return seed_table(spark, rows, DIM_CONGREGATION.schema)


def dim_cell_group(groups: DataFrame) -> DataFrame:
    """Build one row per cell group, with its zone hierarchy, status and congregation."""
    status_cases = (
        (col("grp_status") == code, label)
        for code, label in codes.GROUP_STATUS_LABELS.items()
    )
    derived = {
        "status": first_match(status_cases, codes.DEFAULT_GROUP_STATUS),
        "congregation_key": congregation_key_from_tag(col("grp_tag_congregation")),
    }
    renames = {
        "grp_id": "cg_key",
        "grp_name": "cg_name",
        "grp_tag_zone": "zone",
        "grp_tag_district": "district",
        "grp_tag_subzone": "subzone",
        "grp_zone_leader": "zone_leader",
        "grp_leader_user_key": "leader_member_key",
        "grp_tag_age_group": "age_group",
        "grp_tag_freq": "frequency",
        "grp_size": "cg_size",
    }
    return map_to_table(
        groups.filter(col("grp_type_key") == codes.CELL_GROUP_TYPE),
        DIM_CELL_GROUP,
        renames,
        derived,
    )


def cell_group_memberships(memberships: DataFrame, cell_groups: DataFrame) -> DataFrame:
    """Join memberships to their cell groups, dropping those with a null member key."""
    renamed_memberships = memberships.withColumnsRenamed(
        {
            "member_id": "joining_id",
            "member_joined_date": "joined_at",
            "member_grp_key": "cg_key",
            "member_user_key": "member_key",
        }
    )
    return renamed_memberships.filter(col("member_key").isNotNull()).join(
        cell_groups, "cg_key"
    )


def latest_membership_value(column: str) -> Column:
    """Return an aggregate that takes `column` from the latest membership, breaking ties by highest `joining_id`."""
    return max_by(column, struct("joined_at", "joining_id"))


def dim_member(
    users: DataFrame,
    memberships: DataFrame,
    groups: DataFrame,
    as_of: date,
    conventions: Conventions,
) -> DataFrame:
    """Build one row per person, with the congregation of their most recently joined cell group, even if archived.

    Any non-blank baptism value counts as baptized, for consistency with the existing dashboards.
    """
    congregations = (
        cell_group_memberships(memberships, dim_cell_group(groups))
        .groupBy(col("member_key").alias("user_id"))
        .agg(latest_membership_value("congregation_key").alias("congregation_key"))
    )
    users_with_age = users.withColumn(
        "age", dates.age_in_years(dates.leading_date_key("user_birthdate"), as_of)
    )
    age_bands = (
        codes.COMPLETE_AGE_BANDS
        if conventions.complete_age_bands
        else codes.DASHBOARD_AGE_BANDS
    )
    derived = {
        "full_name": concat_ws(" ", "user_first_name", "user_last_name"),
        "age_group": assign_band(col("age"), age_bands),
        "is_baptized": coalesce(
            ~col("user_baptized").isin(*codes.BLANK_BAPTISM_ENTRIES), lit(False)
        ),
    }
    renames = {
        "user_id": "member_key",
        "user_first_name": "first_name",
        "user_last_name": "last_name",
        "user_gender": "gender",
        "user_membership": "membership",
        "user_created_at": "created_at",
    }
    return map_to_table(
        users_with_age.join(congregations, "user_id", "left"),
        DIM_MEMBER,
        renames,
        derived,
    )
