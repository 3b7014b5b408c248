"""Forecast each congregation's weekly service attendance.

The model multiplies a baseline level by a seasonal index. The level is the congregation's mean over recent weeks. The
index is the church-wide ratio of each forecast week to the baseline weeks in prior years; a single congregation is too
noisy to estimate it from.
"""

from calendar import MONDAY
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from flockhouse.functions.congregations import congregation_label
from flockhouse.functions.dates import date_from_key
from flockhouse.functions.measures import sum_or_zero
from flockhouse.reports.common import filter_with_congregation
from flockhouse.session import cut_lineage
from flockhouse.star.model import Star

HORIZON_WEEKS = 8
BASELINE_WEEKS = 12
WEEKS_PER_YEAR = 52
SEASONAL_YEARS = 2
# Additive smoothing: shrinks the index towards 1 as if this many extra check-ins showed no seasonality.
SMOOTHING_CHECKINS = 200


def celebration_forecast(star: Star, first_week: date | None = None) -> DataFrame:
    """Return eight weeks of forecast and actual check-ins for each congregation with historical data.

    Data dated on or after `first_week` does not affect the forecast.

    Args:
        first_week: The Monday of the first forecast week. By default the forecast covers the last eight complete
            weeks, so that it can be backtested.
    """
    first_week = first_week or _first_incomplete_week(star) - timedelta(
        weeks=HORIZON_WEEKS
    )
    if first_week.weekday() != MONDAY:
        raise ValueError(
            f"Weeks start on Monday, but {first_week} is a {first_week:%A}."
        )
    week = col("week")
    weekly_checkins = cut_lineage(
        filter_with_congregation(star.dated("fact_celebration_attendance"))
        .groupBy(
            "congregation_key",
            floor(datediff(date_from_key(), lit(first_week)) / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(count("*").alias("checkins"))
    )
    history = weekly_checkins.filter(week < 0)
    level = sum_or_zero(when(week >= -BASELINE_WEEKS, col("checkins"))) / least(
        -F.min(week), lit(BASELINE_WEEKS)
    )
    return (
        history.groupBy("congregation_key")
        .agg(level.alias("level"))
        .withColumn("week", explode(sequence(lit(0), lit(HORIZON_WEEKS - 1))))
        .join(_seasonal_index(history), "week", "left")
        .join(weekly_checkins, ["congregation_key", "week"], "left")
        .select(
            congregation_label(),
            date_add(lit(first_week), week * 7).alias("week_start"),
            coalesce("checkins", lit(0)).alias("actual_checkins"),
            F.round(col("level") * coalesce("index", lit(1.0)), 2).alias(
                "forecast_checkins"
            ),
        )
    )


def celebration_outlook(star: Star) -> DataFrame:
    """Forecast the eight weeks after the last complete week, for room and volunteer planning."""
    return celebration_forecast(star, _first_incomplete_week(star)).drop(
        "actual_checkins"
    )


def _seasonal_index(history: DataFrame) -> DataFrame:
    """Compute the `index` per forecast `week`, using only years with check-ins in every baseline and horizon week."""
    week = col("week")
    prior_years = (
        history.withColumn("years_back", explode(sequence(lit(1), lit(SEASONAL_YEARS))))
        .withColumn("week", week + col("years_back") * WEEKS_PER_YEAR)
        .filter(week.between(-BASELINE_WEEKS, HORIZON_WEEKS - 1))
        .groupBy("years_back", "week")
        .agg(F.sum("checkins").alias("checkins"))
    )
    year_window = Window.partitionBy("years_back")
    return (
        prior_years.withColumn(
            "level", avg(when(week < 0, col("checkins"))).over(year_window)
        )
        .withColumn(
            "is_complete",
            count("*").over(year_window) == BASELINE_WEEKS + HORIZON_WEEKS,
        )
        .filter(col("is_complete") & (week >= 0))
        .groupBy("week")
        .agg(
            (
                (F.sum("checkins") + SMOOTHING_CHECKINS)
                / (F.sum("level") + SMOOTHING_CHECKINS)
            ).alias("index")
        )
    )


def _first_incomplete_week(star: Star) -> date:
    """Return the Monday of the first week that is incomplete at the end of the reporting date."""
    next_day = star.as_of + timedelta(days=1)
    return next_day - timedelta(days=next_day.weekday())
