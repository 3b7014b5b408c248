"""Monitoring for the daily sync, based on its stored API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sha2,
    when,
)

from flockhouse.functions.measures import sum_or_zero
from flockhouse.sources.api_records import with_record_count
from flockhouse.star.model import Star


def audit_sync_runs(star: Star) -> DataFrame:
    """Summarise each run's fetch times, response counts (total, failed, duplicate), records and missing pages.

    A response counts as failed if it has no data array. A page is missing if the run reached or passed its number but
    has no successful response for it. Responses with a null job id are grouped together and skip the page check.
    """
    is_success = col("record_count").isNotNull()
    page = col("pj_part")
    distinct_payloads = count_distinct(when(is_success, sha2("pj_json", 256)))
    missing_pages = greatest(F.max(page), lit(0)) - count_distinct(
        when(is_success & (page > 0), page)
    )
    return (
        with_record_count(star.raw["raw_api_json"])
        .groupBy("pj_job_id")
        .agg(
            F.min("pj_datetime").alias("first_fetched"),
            F.max("pj_datetime").alias("last_fetched"),
            count("*").alias("responses"),
            count_if(~is_success).alias("failed_responses"),
            (count_if(is_success) - distinct_payloads).alias("repeated_responses"),
            sum_or_zero("record_count").alias("records"),
            when(col("pj_job_id").isNotNull(), missing_pages).alias("missing_pages"),
        )
    )
