"""Connected components of a document graph."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from flockhouse.llm.arrays import mix64
from flockhouse.llm.tables import Materializer
from flockhouse.llm.workers import ship_library
from flockhouse.operators.skew import skew_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, materialize: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `doc_id` in the materialized edges (`a`, `b`) with the smallest reachable id as its `component`.

    Each iteration contracts the edges in chunks of bounded size, then maps every node to the lowest-hashed node it is
    connected to in any chunk. This shrinks any graph by a constant fraction. Chunks follow the edges' storage order,
    which avoids a shuffle, preserves the locality of edges found together, and splits high-degree nodes across chunks.
    """
    ship_library(edges.sparkSession)
    labels = None
    for seed in count():
        coalesced = edges.coalesce(max(1, -(-edges.count() // links_per_task)))
        stars = materialize(
            coalesced.mapInArrow(
                partial(_contract_edge_chunks, seed, links_per_task),
                "a long, b long, priority long",
            )
        )
        mapping = materialize(
            stars.groupBy("b").agg(min_by("a", "priority")).toDF("node", "label")
        )
        labels = (
            mapping
            if labels is None
            else materialize(_remap_column(labels, "label", mapping))
        )
        # Converged: if no node appeared in more than one chunk, every chunk held complete components.
        if stars.count() == mapping.count():
            break
        edges = materialize(
            _remap_column(
                _remap_column(stars.drop("priority"), "a", mapping), "b", mapping
            )
            .filter("a != b")
            .distinct()
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        skew_join(labels, component_ids, "label", "inner").select(
            col("node").alias("doc_id"), "component"
        )
    )


def update_components(
    components: DataFrame, new_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Incrementally update a `connected_components` result with new materialized edges.

    Each endpoint must be an existing component id or a node that has no component yet.
    """
    merged = connected_components(new_edges, materialize)
    return _remap_column(components, "component", merged).union(
        merged.join(components, "doc_id", "left_anti")
    )


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = skew_join(df, mapping.toDF(column, "target"), column, "left")
    return joined.withColumn(column, coalesce("target", column)).select(*df.columns)


def _contract_edge_chunks(
    seed: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch_slice in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        if sum(map(len, chunk)) + len(batch_slice) > size:
            yield _contract_edges(seed, chunk)
            chunk = []
        chunk.append(batch_slice)
    if chunk:
        yield _contract_edges(seed, chunk)


def _contract_edges(seed: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Contract each component in a chunk to a star graph, from its lowest-hashed node (`a`) to each member (`b`)."""
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in "ab" for batch in batches]
    )
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    priorities, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(first_indices))
    edges = node_indices.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch(
        {"a": nodes[roots], "b": nodes, "priority": priorities[roots]}
    )
