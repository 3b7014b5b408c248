"""Graph algorithms implemented as iterative joins. Each takes O(log n) iterations in the size of the graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from flockhouse.operators.skew import skew_join
from flockhouse.session import cut_lineage


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` links to find the `root` and `depth` of every `node`.

    Both are null if the chain leads into a cycle. Every parent must itself be a node. Uses pointer jumping: each
    iteration replaces a node's known ancestor with that ancestor's ancestor, doubling the distance covered.
    """
    is_root = col("parent").isNull()
    state = cut_lineage(
        nodes.select(
            "node",
            "parent",
            coalesce("parent", "node").alias("ancestor"),
            (~is_root).cast("bigint").alias("steps"),
            is_root.alias("arrived"),
        )
    )
    # Depths are contiguous, so if an iteration resolves no nodes, the remaining ones can never reach a root.
    previous_count = None
    unresolved_count = state.filter(~col("arrived")).count()
    while unresolved_count not in (0, previous_count):
        state = cut_lineage(_pointer_jump(state))
        previous_count = unresolved_count
        unresolved_count = state.filter(~col("arrived")).count()
    return state.select(
        "node",
        "parent",
        when(col("arrived"), col("ancestor")).alias("root"),
        when(col("arrived"), col("steps")).cast("int").alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` (smallest node) and component `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into its
    lowest-hash neighbour, so the graph shrinks by a constant fraction regardless of topology or node numbering.
    Neighbours are only aggregated, never collected into a list, so high-degree nodes need no special handling.
    """
    edges = cut_lineage(_normalize_edges(edges))
    mappings = []
    for seed in count():
        mappings.append(cut_lineage(_pick_representatives(edges, seed)))
        edges = cut_lineage(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "representative", labels)
    labels = cut_lineage(labels)
    components = labels.groupBy("representative").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "representative", "inner").drop(
        "representative"
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    ancestors = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "steps", "arrived").alias("ahead"),
    )
    joined = state.filter(~col("arrived")).join(ancestors, "ancestor")
    return joined.select(
        "node",
        "parent",
        "ahead.ancestor",
        (col("steps") + col("ahead.steps")).alias("steps"),
        "ahead.arrived",
    ).unionByName(state.filter("arrived"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("candidate")
    )
    return candidates.groupBy("node").agg(
        min_by("candidate", hash_node("candidate")).alias("representative")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return _normalize_edges(
        _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their representatives. Nodes missing from `mapping` are left unchanged."""
    lookup = mapping.select(
        col("node").alias(column), col("representative").alias("_merged_into")
    )
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_merged_into", column)
    )
    return relabelled.select(*df.columns)
