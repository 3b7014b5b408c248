"""Entry points that run a batch job and return its stored output.

Each publishes to the store at `target`, which defaults to a new store in the session's shared directory.
"""

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockhouse.conventions import DEFAULT_AS_OF
from flockhouse.operators.loads import read_with_action
from flockhouse.plans import dashboards, landing
from flockhouse.sources.raw import RawLayer
from flockhouse.sources.store import TableStore
from flockhouse.star.model import Star


def land_raw_layer(
    spark: SparkSession, extracts_dir: str, target: str | None = None
) -> DataFrame:
    """Land the twelve extracts unchanged and return the statistics of each stored table."""
    extracts = landing.open_validated_extracts(spark, extracts_dir)
    return landing.read_landing_stats(
        landing.land_raw_layer(extracts, TableStore.at_or_scratch(spark, target))
    )
