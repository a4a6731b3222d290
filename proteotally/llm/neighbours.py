"""Exact k-nearest-neighbour search using a block matrix join on int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is a bounded unit
of work, so neither side has to fit in memory. Tiled int8 products estimate every cosine similarity
within a known error. Only pairs whose upper bound could still reach a query's top k are rescored in
double precision and pushed onto its heap. Pruning never drops a true neighbour, so recall is 1.
"""

import heapq
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from proteotally.llm.batches import map_groups
from proteotally.llm.vectors import (
    to_scaled_matrix,
    compute_cosine_similarities,
    normalize_rows,
    compute_row_norms,
    get_valid_vectors,
)
from proteotally.workspace import materialize

QUERY_BLOCK_COMPONENTS = 1 << 20
CANDIDATE_BLOCK_COMPONENTS = 1 << 19
TILE_QUERIES, TILE_CANDIDATES = 256, 2048
RESCORE_BATCH_COMPONENTS = 1 << 21

INT8_LIMIT = 127
# Tolerance for rounding error in a tile's single-precision scaling and in the bounds themselves.
EPSILON = 1e-6


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` by cosine similarity.

    Both inputs have ``vec_id`` and ``embedding``; see ``vectors.get_valid_vectors`` for how invalid
    rows and duplicate ids are handled. Each query is compared with all candidates of the same
    dimension, except the one with its own id. Ranks start at 1, and ties go to the smaller
    ``vec_id``. A query with fewer than ``k`` candidates returns them all, and empty input returns
    no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(get_valid_vectors(queries))
    candidates = materialize(get_valid_vectors(candidates))
    n_query_blocks = _count_blocks(queries, QUERY_BLOCK_COMPONENTS)
    n_candidate_blocks = _count_blocks(candidates, CANDIDATE_BLOCK_COMPONENTS)
    block_grid = (
        queries.select(
            _assign_block(n_query_blocks),
            _explode_block_ids(n_candidate_blocks),
            lit(True),
            "*",
        )
        .union(
            candidates.select(
                _explode_block_ids(n_query_blocks),
                _assign_block(n_candidate_blocks),
                lit(False),
                "*",
            )
        )
        .toDF("row", "column", "is_query", "id", "vector")
        .withColumn("length", F.size("vector"))
    )
    local_top_k = map_groups(
        block_grid,
        ["row", "column", "length"],
        partial(_search_blocks, k=k),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class Quantized(NamedTuple):
    """Unit vectors approximated as ``codes * scales``, with L2 error bounded by ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def rows(self, row_slice: slice) -> "Quantized":
        return self._make(field[row_slice] for field in self)


def quantize(matrix: np.ndarray) -> Quantized:
    unit_vectors = normalize_rows(matrix)
    scales = np.abs(unit_vectors).max(axis=1) / INT8_LIMIT
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = compute_row_norms(unit_vectors - codes * scales[:, None]) + EPSILON
    return Quantized(codes, scales.astype(np.float32), errors.astype(np.float32))


def cosine_bounds(left: Quantized, right: Quantized) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper Cauchy-Schwarz bounds on the pairwise cosines between two tiles."""
    # BLAS has no integer matmul, so use a float type that represents every int8 dot product exactly.
    dtype = np.float32 if left.codes.shape[1] * INT8_LIMIT**2 < 1 << 24 else np.float64
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    estimate = products * left.scales[:, None] * right.scales
    error = np.outer(1 + left.errors, 1 + right.errors) - 1
    return estimate - error, estimate + error


def _count_blocks(vectors: DataFrame, components_per_block: int) -> int:
    return math.ceil(
        (vectors.select(F.sum(F.size("vector"))).first()[0] or 1) / components_per_block
    )


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


class _VectorBlock:
    def __init__(self, rows: pa.RecordBatch):
        self.ids = rows["id"].to_numpy()
        self.matrix = to_scaled_matrix(rows["vector"])
        self.quantized = quantize(self.matrix)


def _search_blocks(rows: pa.RecordBatch, k: int) -> pa.RecordBatch | None:
    is_query = rows["is_query"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return None
    queries = _VectorBlock(rows.filter(is_query))
    candidates = _VectorBlock(rows.filter(~is_query))
    neighbours = [
        (query_id, -negated_id, score)
        for tile in _tile_slices(len(queries.ids), TILE_QUERIES)
        for query_id, heap in zip(
            queries.ids[tile].tolist(), _search_top_k(queries, tile, candidates, k)
        )
        for score, negated_id in heap
    ]
    return (
        pa.record_batch(list(zip(*neighbours)), ["query_id", "vec_id", "score"])
        if neighbours
        else None
    )


def _search_top_k(
    queries: _VectorBlock, query_tile: slice, candidates: _VectorBlock, k: int
) -> list[list[tuple]]:
    """Return a min-heap of the top k ``(score, -id)`` entries for each query in a tile."""
    query_ids = queries.ids[query_tile]
    query_matrix = queries.matrix[query_tile]
    heaps = [[] for _ in query_ids]
    for candidate_tile in _tile_slices(len(candidates.ids), TILE_CANDIDATES):
        lower, upper = cosine_bounds(
            queries.quantized.rows(query_tile),
            candidates.quantized.rows(candidate_tile),
        )
        is_not_self = query_ids[:, None] != candidates.ids[candidate_tile]
        thresholds = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
        )
        if np.isinf(thresholds).any() and lower.shape[1] >= k:
            kth_lower_bounds = np.partition(
                np.where(is_not_self, lower, -np.inf), -k, axis=1
            )[:, -k]
            thresholds = np.maximum(thresholds, kth_lower_bounds)
        pairs_to_rescore = np.argwhere((upper >= thresholds[:, None]) & is_not_self)
        for batch_slice in _tile_slices(
            len(pairs_to_rescore), RESCORE_BATCH_COMPONENTS // query_matrix.shape[1] + 1
        ):
            query_indices, candidate_indices = pairs_to_rescore[batch_slice].T
            scores = compute_cosine_similarities(
                query_matrix[query_indices],
                candidates.matrix[candidate_tile][candidate_indices],
            )
            _push_to_heaps(
                heaps,
                query_indices,
                candidates.ids[candidate_tile][candidate_indices],
                scores,
                k,
            )
    return heaps


def _push_to_heaps(
    heaps: list, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> None:
    """Merge scored pairs into the heaps. The pairs must be sorted by ``query_indices``."""
    order = np.lexsort((ids, -scores, query_indices))
    top_k = order[
        np.arange(len(query_indices)) - query_indices.searchsorted(query_indices) < k
    ]
    for query_index, vec_id, score in zip(
        query_indices[top_k], ids[top_k].tolist(), scores[top_k].tolist()
    ):
        push = heapq.heappush if len(heaps[query_index]) < k else heapq.heappushpop
        push(heaps[query_index], (score, -vec_id))


def _tile_slices(n_rows: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, n_rows, size)]
