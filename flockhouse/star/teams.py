"""Enrich volunteer shifts with current team names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from flockhouse.sources import api_records
from flockhouse.star.facts import fact_serving


def current_teams(responses: DataFrame) -> DataFrame:
    """Return the latest synced record for each team. Teams have no raw table, only API records."""
    teams = api_records.get_latest_records(
        api_records.extract_records_by_type(responses, [api_records.TEAM])
    )
    return teams.select(col("record_id").alias("team_key"), "team_name", "service_type")


def serving_with_team(shifts: DataFrame, teams: DataFrame) -> DataFrame:
    """Label shifts with their team's current name and service type, so a renamed or moved team keeps its history.

    Each value falls back to the one recorded on the shift if the team is unknown or its value is null.
    """
    enriched = shifts.join(
        teams, col("sa_team_key") == col("team_key"), "left"
    ).withColumns(
        {
            "sa_team_name": coalesce("team_name", "sa_team_name"),
            "sa_service_type": coalesce("service_type", "sa_service_type"),
        }
    )
    return fact_serving(enriched.drop(*teams.columns))
