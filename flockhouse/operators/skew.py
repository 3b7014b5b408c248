"""Joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, in a way that lets Spark split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    later operator relies on the join's partitioning. It therefore skips a join that follows or precedes an aggregation
    on the same key. Replacing the key with an equivalent expression hides both dependencies from the planner.
    """
    key_copies = {
        name: greatest(name, name) for name in ([key] if isinstance(key, str) else key)
    }
    return df.join(lookup.withColumns(key_copies), key, how).withColumns(key_copies)
