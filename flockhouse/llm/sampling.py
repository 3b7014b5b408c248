"""Deterministic, bounded-size sampling for model training."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    create_map,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

MOST_STRATA = 1_000
_HASH_RANGE = 1 << 62


def stratified_sample(
    df: DataFrame, key: str, stratum: Column, max_keys: int
) -> DataFrame:
    """Return the rows for the `max_keys` keys with the lowest hashes in each non-null stratum.

    The input rows are not shuffled. Each stratum's hash cutoff is estimated from its row count, and only hashes below
    about twice the estimate are aggregated to find the exact cutoff.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    hashes = df.select(stratum.alias("stratum"), key_hash.alias("draw")).dropna()
    stratum_counts = dict(
        hashes.groupBy("stratum").count().limit(MOST_STRATA + 1).collect()
    )
    if len(stratum_counts) > MOST_STRATA:
        raise ValueError(f"A model can tell at most {MOST_STRATA} classes apart.")
    if max(stratum_counts.values(), default=0) <= max_keys:
        return df.filter(stratum.isNotNull())
    candidates = hashes.filter(
        col("draw") / _HASH_RANGE
        < (2 * max_keys + 50) / map_lookup(stratum_counts, col("stratum"))
    )
    cutoff = array_max(F.slice(sort_array(collect_set("draw")), 1, max_keys))
    return df.filter(
        key_hash
        <= map_lookup(
            dict(candidates.groupBy("stratum").agg(cutoff).collect()), stratum
        )
    )


def map_lookup(mapping: dict, key: Column) -> Column:
    """Look up `key` in a small dictionary, returning null if it is missing."""
    return (
        create_map(*map(lit, chain.from_iterable(mapping.items())))[key]
        if mapping
        else lit(None)
    )
