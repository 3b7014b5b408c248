"""SCD Type 2 history of each member's congregation. The member dimension holds only the current value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, max_by, struct
from pyspark.sql.types import BooleanType, TimestampType

from flockhouse.functions.dates import local_date
from flockhouse.schema.model import Field, Table
from flockhouse.schema.star import DIM_MEMBER
from flockhouse.star.model import Star

CONGREGATION_HISTORY = Table(
    "member_congregation_history",
    key=("member_key", "valid_from"),
    fields=(
        *DIM_MEMBER.pick("member_key", "congregation_key"),
        Field("valid_from", TimestampType(), required=True),
        Field("valid_to", TimestampType()),
        Field("is_current", BooleanType(), required=True),
    ),
)


def congregation_history(star: Star) -> DataFrame:
    """Build one row per known member and validity period. Joining another congregation's cell group starts a period.

    `valid_from` is inclusive and `valid_to` is exclusive. Ties on `joined_at` are broken by highest `joining_id`.
    """
    memberships = (
        star.joinings.groupBy("member_key", col("joined_at").alias("valid_from"))
        .agg(max_by("congregation_key", "joining_id").alias("congregation_key"))
        .join(star["dim_member"], "member_key", "left_semi")
    )
    # Detect changes within each day first, so that a skewed member key is distributed across many tasks.
    changes = _congregation_changes(
        _congregation_changes(memberships, local_date("valid_from", "UTC"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("member_key").orderBy("valid_from")
    )
    history = changes.withColumn("valid_to", valid_to).withColumn(
        "is_current", col("valid_to").isNull()
    )
    return history.select(*CONGREGATION_HISTORY.columns)


def _congregation_changes(
    memberships: DataFrame, *partition_columns: Column
) -> DataFrame:
    """Keep each member's first membership and any whose congregation differs from the previous one."""
    current = struct("congregation_key")
    previous = lag(current).over(
        Window.partitionBy("member_key", *partition_columns).orderBy("valid_from")
    )
    return (
        memberships.withColumn("stays", current.eqNullSafe(previous))
        .filter(~col("stays"))
        .drop("stays")
    )
