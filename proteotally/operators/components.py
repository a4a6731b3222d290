"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its partition in bounded chunks, and
each vertex is mapped to the lowest-priority vertex that any task connected it to. Edges are then
relabelled and self-loops are dropped. Priorities are hashes reseeded on every iteration, so the
graph shrinks by a constant factor regardless of its topology (Boegeholz, Brand and Todor, 2020),
and the edges of a high-degree vertex are spread over many tasks.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from proteotally.functions.kernels import register_pickle_by_value
from proteotally.workspace import release_materialized, materialize

register_pickle_by_value(__name__)

# Arrow batches hold 10,000 edges by default.
BATCHES_PER_CHUNK = 200
# Larger partitions allow more contraction per task, so fewer iterations are needed.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, component`` for each non-isolated vertex of a two-column edge list.

    Vertex IDs may be strings or numbers. Each component is labelled with one of its vertex IDs.
    """
    edges = materialize(edges.toDF("one", "other").filter("one != other"))
    n_edges = edges.count()
    vertex_maps = []
    for seed in count():
        vertex_maps.append(materialize(_contract_graph(edges, n_edges, seed)))
        previous_edges = edges
        edges = materialize(_relabel_edges(edges, vertex_maps[-1]))
        release_materialized(previous_edges)
        if not (n_edges := edges.count()):
            break
    labels = vertex_maps.pop()
    for vertex_map in reversed(vertex_maps):
        joined = vertex_map.join(labels.toDF("target", "final"), "target", "left")
        labels = joined.selectExpr("vertex", "coalesce(final, target) AS target")
    return labels.toDF("vertex", "component")


def _contract_graph(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    vertex_type = edges.schema["one"].dataType.simpleString()
    return (
        edges.selectExpr("stack(2, one, other, other, one) AS (one, other)")
        .hint("rebalance", "one")
        .coalesce(n_edges // EDGES_PER_TASK + 1)
        .selectExpr(
            "*",
            f"xxhash64({seed}, one) AS one_priority",
            f"xxhash64({seed}, other) AS other_priority",
        )
        .mapInArrow(
            _find_local_roots,
            f"vertex {vertex_type}, target {vertex_type}, priority bigint",
        )
        .groupBy("vertex")
        .agg(min_by("target", "priority").alias("target"))
    )


def _relabel_edges(edges: DataFrame, vertex_map: DataFrame) -> DataFrame:
    return (
        edges.join(vertex_map.toDF("one", "new_one"), "one")
        .join(vertex_map.toDF("other", "new_other"), "other")
        .filter("new_one != new_other")
        .selectExpr(
            "least(new_one, new_other) AS one", "greatest(new_one, new_other) AS other"
        )
        .distinct()
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            [*edges["one"].chunks, *edges["other"].chunks]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[codes] = np.append(edges["one_priority"], edges["other_priority"])
        priority_order = np.argsort(priority)
        src, dst = np.split(np.argsort(priority_order)[codes], 2)
        roots = priority_order[find_component_roots(src, dst, len(priority))]
        yield pa.record_batch(
            {
                "vertex": endpoints.dictionary.take(priority_order),
                "target": endpoints.dictionary.take(roots),
                "priority": priority[roots],
            }
        )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Return the lowest vertex index in each vertex's connected component."""
    roots = np.arange(n_vertices)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
