"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document by every (coordinate, value) in its signature. Two documents that match on T of the 64
   coordinates share one of their 65 - T rarest postings, so only that prefix is joined (prefix filtering). The long
   posting lists are skipped, and their collisions are counted from the signatures.
3. Partition each posting list into blocks of bounded size. Within a block, verify pairs with at least T collisions
   on their full shingle sets. Each task emits only enough edges to connect the matches, not all pairs.
4. Compare across blocks in multi-block lists, skipping pairs that are already connected. Each list is partitioned
   differently, so step 3 already connects large duplicate clusters. No candidate is ever dropped.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flockhouse.llm import minhash
from flockhouse.llm.components import connected_components, update_components
from flockhouse.llm.minhash import NUM_PERMUTATIONS, SimilarityConfig
from flockhouse.llm.tables import (
    DOCUMENT_KEY,
    Materializer,
    broadcast_if_small,
    stored,
    text_version,
    sanitized_text,
    working_tables,
)
from flockhouse.llm.workers import text_udf_column
from flockhouse.operators.skew import skew_join

# A document's weight is this base plus its shingle count, which bounds both document count and text size per block.
DOCUMENT_WEIGHT = 1_000
BLOCK_WEIGHT = 1_000_000

_ENTRY_COLUMNS = [
    *DOCUMENT_KEY,
    "n_shingles",
    "signature",
    "prefix",
    "component",
    "posting",
    "block",
    "tile",
]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and `kept` marks the document with that id. Null
    texts and texts without words match nothing. Rows with a null id are kept and have no component. Rows that share
    an id belong to the same component, regardless of their texts.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    with working_tables(docs.sparkSession) as materialize:
        doc_digests, unique_sketches = _deduplicate_shingle_sets(
            texts, similarity, materialize
        )
        exact_matches = doc_digests.select("digest", col("doc_id").alias("b")).join(
            unique_sketches, "digest"
        )
        edges = materialize(
            exact_matches.select(col("doc_id").alias("a"), "b").filter("a != b")
        )

        prefixes = _build_prefixes(unique_sketches, similarity, materialize)
        edges = edges.union(
            _find_duplicate_edges(
                _build_intra_block_tiles(_entries(prefixes), block_weight),
                texts,
                similarity,
                materialize,
            )
        )
        components = connected_components(edges, materialize)
        multi_block_entries = _entries(prefixes, heavier_than=block_weight)
        if not multi_block_entries.isEmpty():
            cross_block_edges = _find_duplicate_edges(
                _build_cross_block_tiles(
                    multi_block_entries, components, block_weight, materialize
                ),
                texts,
                similarity,
                materialize,
            )
            if not cross_block_edges.isEmpty():
                components = update_components(
                    components, cross_block_edges, materialize
                )

        component_id = coalesce("component", "doc_id")
        is_canonical = component_id.eqNullSafe(col("doc_id"))
        clustered_docs = doc_digests.join(components, "doc_id", "left")
        return stored(
            clustered_docs.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    return rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        "row.*"
    )


def _deduplicate_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count and `digest`, and the first document's full sketch per non-empty shingle set."""
    sketch = text_udf_column(
        texts.sparkSession,
        lambda: partial(minhash.sketch, similarity),
        minhash.SKETCH_SCHEMA,
    )
    with working_tables(texts.sparkSession) as materialize_temp:
        sketches = materialize_temp(
            texts.select("doc_id", text_version(), sketch.alias("sketch")).select(
                *DOCUMENT_KEY, "sketch.*"
            )
        )
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        first_sketch = F.min(
            struct(*DOCUMENT_KEY, "n_shingles", "signature", "postings")
        ).alias("first")
        unique_sketches = (
            valid_sketches.groupBy("digest")
            .agg(first_sketch)
            .select("digest", "first.*")
        )
        return materialize(
            sketches.select("doc_id", "n_shingles", "digest")
        ), materialize(unique_sketches)


def _document_weight() -> Column:
    return col("n_shingles") + DOCUMENT_WEIGHT


def _build_prefixes(
    unique_sketches: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return the shared posting `lists` among each document's rarest, and a bitmask of their coordinates (`prefix`).

    Postings unique to one document are the rarest. They count toward the prefix length but need no index entry.
    """
    postings = unique_sketches.select(
        *DOCUMENT_KEY, "n_shingles", explode("postings").alias("posting")
    )
    posting_stats = postings.groupBy("posting").agg(
        count("*").alias("documents"), F.sum(_document_weight()).alias("list_weight")
    )
    shared_postings = skew_join(
        postings, materialize(posting_stats.filter("documents > 1")), "posting", "inner"
    )
    sorted_lists = sort_array(collect_list(struct("list_weight", "posting")))
    lists_by_doc = shared_postings.groupBy(*DOCUMENT_KEY).agg(
        sorted_lists.alias("lists")
    )
    prefix_length = size("lists") - similarity.min_collisions + 1
    prefixes = lists_by_doc.filter(prefix_length > 0).withColumn(
        "lists", F.slice("lists", 1, prefix_length)
    )
    mask = expr(
        f"aggregate(lists.posting, 0L, (mask, posting) -> mask | shiftleft(1L, posting & {NUM_PERMUTATIONS - 1}))"
    )
    enriched_prefixes = prefixes.withColumn("prefix", mask).join(
        unique_sketches.drop("digest", "postings"), DOCUMENT_KEY
    )
    return materialize(enriched_prefixes)


def _entries(prefixes: DataFrame, heavier_than: int = 0) -> DataFrame:
    """Explode prefixes into one row per document and posting list, with the list's `posting` and `list_weight`."""
    posting_lists = (
        F.filter("lists", lambda entry: entry["list_weight"] > heavier_than)
        if heavier_than
        else col("lists")
    )
    return prefixes.select("*", inline(posting_lists)).drop("lists")


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64(*DOCUMENT_KEY, "posting"), n_blocks)


def _build_intra_block_tiles(entries: DataFrame, block_weight: int) -> DataFrame:
    partitioned = entries.withColumn(
        "block", _block_id(ceil(col("list_weight") / block_weight))
    )
    tile_id = minhash.tile_number(col("block"), col("block"))
    return partitioned.withColumns({"component": col("doc_id"), "tile": tile_id})


def _build_cross_block_tiles(
    entries: DataFrame,
    components: DataFrame,
    block_weight: int,
    materialize: Materializer,
) -> DataFrame:
    """Build a tile for each block pair in a posting list, unless both hold only its largest component by weight."""
    entries = materialize(
        entries.join(components, "doc_id", "left").withColumn(
            "component", coalesce("component", "doc_id")
        )
    )
    component_weights = entries.groupBy("posting", "component").agg(
        F.sum(_document_weight()).alias("weight")
    )
    posting_stats = component_weights.groupBy("posting").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("other_blocks"),
    )
    is_main = col("component") == col("main")
    n_main_blocks = col("main_blocks")
    n_other_blocks = col("other_blocks")
    paired_blocks = sequence(
        lit(0),
        when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    return (
        skew_join(entries, posting_stats.filter(n_other_blocks > 0), "posting", "inner")
        .withColumn(
            "block",
            when(is_main, n_other_blocks + _block_id(n_main_blocks)).otherwise(
                _block_id(n_other_blocks)
            ),
        )
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "tile",
            minhash.tile_number(
                least("block", "partner"), greatest("block", "partner")
            ),
        )
    )


def _find_duplicate_edges(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Find candidate pairs by counting collisions in each tile, then join in their texts and verify them."""
    tiles = tiles.select(*_ENTRY_COLUMNS)
    candidates = materialize(
        _partition_by_tile(tiles).mapInArrow(
            partial(minhash.entries_with_candidates, similarity), tiles.schema
        )
    )
    if candidates.isEmpty():
        return candidates.select(col("doc_id").alias("a"), col("doc_id").alias("b"))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    entries_with_text = candidates.join(
        candidate_texts.select("doc_id", text_version(), "text").dropDuplicates(
            DOCUMENT_KEY
        ),
        DOCUMENT_KEY,
    )
    return materialize(
        _partition_by_tile(entries_with_text).mapInArrow(
            partial(minhash.confirmed_links, similarity), "a long, b long"
        )
    )


def _partition_by_tile(entries: DataFrame) -> DataFrame:
    return entries.repartition("posting", "tile").sortWithinPartitions(
        "posting", "tile", "doc_id"
    )
