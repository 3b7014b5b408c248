"""Summaries that trace rejected rows so they can be corrected at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from flockhouse.operators.tables import union_by_name
from flockhouse.star.meetings import rejected_attendance, rejected_meetings
from flockhouse.star.model import Star


def rejects_by_reason(star: Star) -> DataFrame:
    """Count rejected rows and affected meetings per fact table and reason, with an example event id."""
    attendance = rejected_attendance(
        star.raw["raw_attendance"], star.meetings
    ).withColumnRenamed("att_event_key", "event_id")
    rejects = {
        "fact_cg_attendance": attendance,
        "fact_cg_submission": rejected_meetings(star.meetings),
    }
    tagged_rejects = (
        df.withColumn("table_name", lit(name)) for name, df in rejects.items()
    )
    return (
        union_by_name(tagged_rejects)
        .groupBy("table_name", "reject_reason")
        .agg(
            count("*").alias("rejected_rows"),
            count_distinct("event_id").alias("meetings"),
            F.max("event_id").alias("example_event_id"),
        )
    )
