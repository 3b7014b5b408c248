"""Change detection for large tables without a full shuffle.

A bucket (the `slice` column) is a small range of ids. Sources assign ids sequentially and store adjacent ids together,
so each task reduces its rows to a few checksums before the shuffle, and a nightly load touches few buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, xxhash64

from flockhouse.session import cut_lineage

BUCKET_BITS = 8


def bucket_id(key: str) -> Column:
    return shiftright(col(key).cast("bigint"), BUCKET_BITS).alias("slice")


def checksum(*columns: Column | str) -> Column:
    """Aggregate rows into an order-independent checksum that changes if any row is added, removed or modified."""
    row_hash = xxhash64(*columns)
    # Sum each half of the hash separately so that billions of rows do not cause an overflow.
    low_sum = F.sum(row_hash.bitwiseAND(0x7FFFFFFF))
    high_sum = F.sum(shiftright(row_hash, 32))
    return xxhash64(count("*"), low_sum, high_sum).alias("digest")


def distinct_buckets(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct buckets in `df`, materialised so that Spark knows whether it can broadcast them."""
    return cut_lineage(df.select(bucket_id(key)).distinct())


def filter_by_buckets(df: DataFrame, key: str, buckets: DataFrame) -> DataFrame:
    return df.join(buckets.select("slice"), bucket_id(key) == col("slice"), "left_semi")
