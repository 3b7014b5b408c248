"""Approximate maximum inner product search using multi-index hashing.

Vectors are partitioned into bounded-size shards and queries into blocks. For each (shard, block) pair, a task indexes
the shard's binary codes, retrieves all codes within a Hamming radius of each query, and reranks the candidates by exact
inner product. The codes only capture direction, so vectors are bucketed by norm before sharding.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    hypot,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from flockhouse.llm.binary_codes import MultiIndex, encode, learn_rotations
from flockhouse.llm.sampling import stratified_sample, map_lookup
from flockhouse.llm.tables import stored
from flockhouse.llm.workers import ship_library

# Maximum ratio between the norms of any two vectors in a shard.
NORM_BUCKET_RATIO = 1.15
QUERIES_PER_PROBE = 64

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    candidates_per_neighbour: int = 50,
    sample_size: int = 5_000,
    shard_size: int = 16_384,
    block_size: int = 2_048,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner product. Self-matches
    are excluded and ties are broken by the smaller id. Rows are dropped if the id is null, or the vector is null, zero,
    non-finite or not of the most common dimension. Results are deduplicated by id, keeping the highest score.

    Args:
        candidates_per_neighbour: The search radius in each shard expands until it covers this many codes per neighbour.
        sample_size: Maximum number of vectors used to learn the codes. All vectors are still indexed.
        shard_size, block_size: Approximate number of vectors and queries per task, respectively.
    """
    ship_library(vectors.sparkSession)
    vectors = stored(
        _filter_valid_vectors(vectors).withColumns(
            {"dimension": size("embedding"), "band": _norm_bucket()}
        )
    )
    most_common = (
        vectors.groupBy("dimension").count().orderBy(desc("count"), "dimension").first()
    )
    if most_common is None:
        return _rank_top_k(
            vectors.select(
                col("vec_id").alias("query_id"), "vec_id", lit(0.0).alias("score")
            ),
            k,
        )
    vectors = vectors.filter(col("dimension") == most_common.dimension)
    queries = _filter_valid_vectors(queries).filter(
        size("embedding") == most_common.dimension
    )
    sample = stratified_sample(vectors, "vec_id", col("dimension"), sample_size)
    rotations = learn_rotations(
        _to_embedding_matrix(sample.orderBy("vec_id").limit(sample_size).toArrow())
    )

    shard_counts = {
        bucket: -(-count // shard_size)
        for bucket, count in sorted(vectors.groupBy("band").count().collect())
    }
    shard_offsets = dict(
        zip(shard_counts, accumulate(shard_counts.values(), initial=0))
    )
    num_blocks = max(1, -(-queries.count() // block_size))
    bucket = col("band")
    row_hash = xxhash64("vec_id", "embedding")
    shard = map_lookup(shard_offsets, bucket) + pmod(
        row_hash, map_lookup(shard_counts, bucket)
    )
    vectors_df = vectors.select(
        "vec_id",
        "embedding",
        shard.alias("shard"),
        _explode_range(num_blocks).alias("block"),
    )
    queries_df = queries.select(
        "*",
        _explode_range(sum(shard_counts.values())).alias("shard"),
        pmod(row_hash, num_blocks).alias("block"),
    )
    cogrouped = vectors_df.groupBy("shard", "block").cogroup(
        queries_df.groupBy("shard", "block")
    )
    search = partial(_search_shard, rotations, k, k * candidates_per_neighbour)
    candidates = cogrouped.applyInArrow(
        lambda shard, block: search(shard, block),
        "query_id long, vec_id long, score double",
    )
    return _rank_top_k(candidates, k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return (
        df.select(col("vec_id").cast("long"), "embedding").filter(is_valid).distinct()
    )


def _norm_bucket() -> Column:
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    return F.round(log(NORM_BUCKET_RATIO, least(norm, lit(1e300)))).cast("int")


def _explode_range(stop: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(stop - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_shard(
    rotations: np.ndarray, k: int, num_candidates: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not (len(shard) and len(block)):
        return _RESULT_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard)
    query_ids = block["vec_id"].to_numpy()
    queries = _to_embedding_matrix(block)
    # Centre the vectors before encoding: the mean only shifts a query's scores by a constant.
    index = MultiIndex(encode(vectors - vectors.mean(axis=0), rotations))
    query_codes = encode(queries, rotations)
    # Over-fetch so that enough distinct ids remain even if every duplicate row falls within the radius.
    fetch_size = num_candidates + 1 + len(ids) - len(np.unique(ids))
    results = []
    for batch_start in range(0, len(queries), QUERIES_PER_PROBE):
        masks = index.search(
            query_codes[batch_start : batch_start + QUERIES_PER_PROBE], fetch_size
        )
        for query_idx, mask in enumerate(masks, batch_start):
            rows = np.flatnonzero(mask & (ids != query_ids[query_idx]))
            scores = (vectors[rows] * queries[query_idx]).sum(axis=1)
            order = np.lexsort((ids[rows], -scores))
            _, best_per_id = np.unique(ids[rows[order]], return_index=True)
            top_k = order[np.sort(best_per_id)[:k]]
            results.append(
                (
                    np.full(len(top_k), query_ids[query_idx]),
                    ids[rows[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
