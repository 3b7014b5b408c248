"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Chunks of equal length are interchangeable, so the packing plan only needs a histogram of chunk lengths, whose size
is bounded by the sequence capacity. Each chunk then looks up its position in the plan by rank. The result is
equivalent to a single best-fit pass over all chunks, regardless of partitioning.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from flockhouse.llm.arrays import sizes_to_offsets, to_struct_array
from flockhouse.llm.tables import shuffle_partitions, stored, unnest_row
from flockhouse.llm.tokens import END_ID, ID_TYPE, token_ids
from flockhouse.llm.workers import ship_library

SEQUENCE_LENGTH = 2048


def split_into_chunks(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise documents and split them into chunks of `capacity` tokens. Only the first chunk may be shorter.

    Returns `doc_id`, `piece` (0-based chunk index), `start` and `length` in tokens, and `ids` in `token_ids` format.
    A null or empty text yields one chunk containing only `end_id`. Rows with null or duplicate ids are kept.
    """
    tokenised = docs.select(
        "doc_id", token_ids(docs.sparkSession, tokenizer_path, end_id).alias("ids")
    )
    num_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("int")
    last_chunk = floor((num_tokens - 1) / capacity).cast("int")
    chunks = tokenised.withColumn("piece", explode(sequence(lit(0), last_chunk)))
    end = num_tokens - (last_chunk - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    return chunks.select(
        "doc_id",
        "piece",
        start.cast("long").alias("start"),
        (end - start).cast("long").alias("length"),
        substring(
            "ids", start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
        ).alias("ids"),
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a 0-based `sequence_id` and an `offset` within that sequence.

    Requires `doc_id`, `piece` and `length`; other columns pass through. Raises ValueError if a length is null or not in
    [1, `capacity`]. Ties are broken by a hash of `doc_id` and `piece`. Duplicate rows each get their own position.
    """
    spark = chunks.sparkSession
    ship_library(spark)
    # Chunk lengths can be heavily skewed, so spread the ranking of each length across shards.
    shard = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark)))
    sharded = stored(
        chunks.select(struct("*").alias("row"), "length", shard.alias("shard"))
    )
    length_counts = dict(sharded.groupBy("length").count().collect())
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    plan = np.array(list(plan_best_fit(length_counts, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )

    cumulative_window = Window.partitionBy("length").orderBy("shard")
    rank_offsets = sharded.groupBy("length", "shard").count()
    rank_offsets = rank_offsets.select(
        "length",
        "shard",
        (F.sum("count").over(cumulative_window) - col("count")).alias("base"),
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = sharded.withColumn("number", row_number().over(shard_window)).join(
        rank_offsets, ["length", "shard"]
    )

    @arrow_udf("sequence_id long, offset long")
    def locate(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return _locate_chunks(Placement(*plan.T), lengths.to_numpy(), ranks.to_numpy())

    assigned = ranked.select(
        "row", locate("length", col("base") + col("number") - 1).alias("place")
    )
    return unnest_row(
        assigned, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the ordered chunk `doc_ids` and `lengths` for attention masks."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


class Placement(NamedTuple):
    """A plan step that adds `per_bin` equal-length chunks to each of `bins` consecutive bins, starting at `offset`."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for a histogram of chunk lengths, longest first, choosing the fullest bin that fits each chunk.

    The chosen bin remains the best fit until it cannot hold another chunk, and bins that had the same free space come
    next, so one step covers a whole range of bins. Each length adds at most three ranges, which bounds the plan size.
    """
    open_bins, num_bins = OpenBins(capacity), 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space = open_bins.tightest(length) or capacity
            per_bin = min(free_space // length, remaining)
            if free_space == capacity:
                bins = range(num_bins, num_bins + remaining // per_bin)
                num_bins = bins.stop
            else:
                bins = open_bins.take(free_space, remaining // per_bin)
            yield Placement(
                length, bins.start, len(bins), per_bin, capacity - free_space
            )
            open_bins.add(free_space - per_bin * length, bins)
            remaining -= per_bin * len(bins)


class OpenBins:
    """Bin ranges indexed by free space, with a segment tree that tracks the maximum free space in each subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space among bins that can fit `length`, or None if no bin can."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def add(self, free_space: int, bins: range) -> None:
        self._runs[free_space].append(bins)
        self._update(free_space)

    def take(self, free_space: int, max_bins: int) -> range:
        """Remove and return up to `max_bins` consecutive bins with exactly `free_space` left."""
        bins = self._runs[free_space].pop()
        if len(bins) > max_bins:
            self._runs[free_space].append(bins[max_bins:])
        self._update(free_space)
        return bins[:max_bins]

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _locate_chunks(plan: Placement, lengths: np.ndarray, ranks: np.ndarray) -> pa.Array:
    """Map each chunk's rank within its length to a sequence id and offset. Each field of `plan` is a column array."""
    step_offsets = sizes_to_offsets(plan.bins * plan.per_bin)
    global_ranks = step_offsets[np.searchsorted(-plan.length, -lengths)] + ranks
    steps = np.searchsorted(step_offsets, global_ranks, "right") - 1
    bins, slots = np.divmod(global_ranks - step_offsets[steps], plan.per_bin[steps])
    return to_struct_array(
        sequence_id=plan.first_bin[steps] + bins,
        offset=plan.offset[steps] + slots * lengths,
    )
