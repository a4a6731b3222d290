"""Pairwise overlaps, distances and correlations of named vectors via block matrix multiplication.

Input vectors are sparse ``name, feature, value`` entries. A self-join on the feature would emit
every pair of names once per shared feature. Instead, names are hash-partitioned into blocks and
features into shards. Each task processes a tile (one shard of two blocks), aggregates in NumPy,
and emits one partial sum per pair of names. This bounds task input and output regardless of
feature frequency or vector size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, sqrt
from pyspark.sql.group import GroupedData

from proteotally.functions.kernels import register_pickle_by_value
from proteotally.session import get_parallelism

register_pickle_by_value(__name__)

BLOCK_NAMES = 512
MAX_TASK_ENTRIES = 2_000_000
MIN_TASK_ENTRIES = 100_000


def compute_overlaps(entries: DataFrame) -> DataFrame:
    """Return ``n_shared`` and ``sum_of_min`` for each ``name_a < name_b`` that shares a feature."""
    n_names, n_entries, max_vector_entries = (
        entries.groupBy("name")
        .count()
        .agg(count("*"), F.sum("count"), F.max("count"))
        .first()
    )
    tile_entries = (
        min(n_entries, 2 * BLOCK_NAMES * max_vector_entries) if n_names else 0
    )
    sharded = _assign_shards(entries, _count_shards(entries, n_names, tile_entries))
    return (
        _group_into_tiles(sharded, n_names)
        .applyInArrow(
            _compute_tile_overlaps, "one string, other string, n bigint, total double"
        )
        .transform(_canonicalize_pairs)
        .groupBy("name_a", "name_b")
        .agg(F.sum("n").alias("n_shared"), F.sum("total").alias("sum_of_min"))
    )


def compute_euclidean_distances(entries: DataFrame) -> DataFrame:
    """Return the Euclidean ``distance`` for each ``name_a < name_b``. Missing features count as 0.

    Differences are taken before squaring, so identical vectors have a distance of exactly 0.
    """
    n_names, n_features = entries.agg(
        approx_count_distinct("name"), approx_count_distinct("feature")
    ).first()
    n_shards = _count_shards(
        entries, n_names, min(n_names, 2 * BLOCK_NAMES) * n_features
    )
    sharded = _assign_shards(entries, n_shards)
    if n_shards > 1:
        # Add zero placeholders so that a vector is still compared in shards where it has no entries.
        placeholders = (
            entries.select("name")
            .distinct()
            .selectExpr(
                "name", "0D AS value", f"explode(sequence(0, {n_shards - 1})) AS shard"
            )
        )
        sharded = sharded.unionByName(placeholders, allowMissingColumns=True)
    return (
        _group_into_tiles(sharded, n_names)
        .applyInArrow(
            _compute_tile_squared_distances, "one string, other string, total double"
        )
        .transform(_canonicalize_pairs)
        .groupBy("name_a", "name_b")
        .agg(sqrt(F.sum("total")).alias("distance"))
    )


def compute_correlations(
    entries: DataFrame, n_features: int, min_abs_corr: float
) -> DataFrame:
    """Return ``name_a, name_b, n_shared, correlation`` where ``|correlation| >= min_abs_corr``.

    Vectors have length ``n_features``, missing features count as 0, and constant vectors are
    excluded. Pearson coefficients are compared with the threshold at 9 decimal places inside each
    task, so weakly correlated pairs are never emitted.
    """
    n_names = entries.select("name").distinct().count()
    return (
        _group_into_tiles(_assign_shards(entries, 1), n_names)
        .applyInArrow(
            lambda tile: _compute_tile_correlations(tile, n_features, min_abs_corr),
            "one string, other string, n_shared bigint, correlation double",
        )
        .transform(_canonicalize_pairs)
        .select("name_a", "name_b", "n_shared", "correlation")
    )


def _count_blocks(n_names: int) -> int:
    return max(1, math.ceil(n_names / BLOCK_NAMES))


def _count_shards(entries: DataFrame, n_names: int, tile_entries: int) -> int:
    """Choose a shard count that fits each task in memory and, given enough data, uses all cores."""
    n_block_pairs = math.comb(_count_blocks(n_names) + 1, 2)
    shards_for_cores = math.ceil(get_parallelism(entries.sparkSession) / n_block_pairs)
    shards_for_memory = math.ceil(tile_entries / MAX_TASK_ENTRIES)
    return max(
        1, shards_for_memory, min(shards_for_cores, tile_entries // MIN_TASK_ENTRIES)
    )


def _assign_shards(entries: DataFrame, n_shards: int) -> DataFrame:
    return entries.selectExpr("*", f"pmod(xxhash64(feature), {n_shards}) AS shard")


def _group_into_tiles(sharded: DataFrame, n_names: int) -> GroupedData:
    """Replicate each entry to every block pair that includes its block, then group by tile."""
    n_blocks = _count_blocks(n_names)
    tile_keys = ["first_block", "second_block", "shard"]
    return (
        sharded.selectExpr(
            "*",
            f"pmod(xxhash64(name), {n_blocks}) AS block",
            f"explode(sequence(0, {n_blocks - 1})) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
        )
        .repartition(get_parallelism(sharded.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _canonicalize_pairs(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.selectExpr(
        "*", "least(one, other) AS name_a", "greatest(one, other) AS name_b"
    )


def _encode_tile(
    tile: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode a tile.

    Returns the distinct names, the name index, feature index and value of each entry, and a
    boolean mask of the pairs to compute.
    """
    names = tile["name"].combine_chunks().dictionary_encode()
    features = (
        tile["feature"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    name_idx = names.indices.to_numpy()
    order_key = np.arange(len(names.dictionary))
    if tile["first_block"][0] != tile["second_block"][0]:
        order_key[name_idx] = tile["block"].to_numpy()
    pair_mask = order_key[:, None] < order_key[None, :]
    return (
        names.dictionary,
        name_idx,
        features.indices.to_numpy(),
        tile["value"].to_numpy(),
        pair_mask,
    )


def _build_pair_table(
    names: pa.Array, pair_mask: np.ndarray, **sums: np.ndarray
) -> pa.Table:
    row_idx, col_idx = np.nonzero(pair_mask)
    columns = {name: matrix[row_idx, col_idx] for name, matrix in sums.items()}
    return pa.table(
        {"one": names.take(row_idx), "other": names.take(col_idx), **columns}
    )


def _compute_tile_overlaps(tile: pa.Table) -> pa.Table:
    names, name_idx, feature_idx, values, pair_mask = _encode_tile(tile)
    postings = np.flatnonzero(pair_mask.any(axis=0)[name_idx])
    postings = postings[np.argsort(feature_idx[postings])]
    posting_name_idx = name_idx[postings]
    posting_values = values[postings]
    posting_lengths = np.bincount(
        feature_idx[postings], minlength=feature_idx.max() + 1
    )
    posting_ends = np.cumsum(posting_lengths)
    entries_by_name = np.split(np.argsort(name_idx), np.cumsum(np.bincount(name_idx)))

    counts = np.zeros(pair_mask.shape, np.int64)
    totals = np.zeros(pair_mask.shape)
    for i in np.flatnonzero(pair_mask.any(axis=1)):
        entry_idx = entries_by_name[i]
        n_matches = posting_lengths[feature_idx[entry_idx]]
        match_idx = np.repeat(
            posting_ends[feature_idx[entry_idx]] - np.cumsum(n_matches), n_matches
        ) + np.arange(n_matches.sum())
        min_values = np.minimum(
            np.repeat(values[entry_idx], n_matches), posting_values[match_idx]
        )
        counts[i] = np.bincount(posting_name_idx[match_idx], minlength=len(names))
        totals[i] = np.bincount(posting_name_idx[match_idx], min_values, len(names))
    return _build_pair_table(names, pair_mask & (counts > 0), n=counts, total=totals)


def _compute_tile_squared_distances(tile: pa.Table) -> pa.Table:
    names, name_idx, feature_idx, values, pair_mask = _encode_tile(tile)
    vectors = np.zeros((len(names), feature_idx.max() + 1))
    vectors[name_idx, feature_idx] = values
    totals = np.zeros(pair_mask.shape)
    for i in np.flatnonzero(pair_mask.any(axis=1)):
        differences = vectors[pair_mask[i]] - vectors[i]
        totals[i, pair_mask[i]] = np.einsum("ij,ij->i", differences, differences)
    return _build_pair_table(names, pair_mask, total=totals)


def _compute_tile_correlations(
    tile: pa.Table, n_features: int, min_abs_corr: float
) -> pa.Table:
    names, name_idx, feature_idx, values, pair_mask = _encode_tile(tile)
    vectors, presence = np.zeros((2, len(names), n_features))
    vectors[name_idx, feature_idx], presence[name_idx, feature_idx] = values, 1
    has_variance = np.ptp(vectors, axis=1) > 0
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors[has_variance] /= np.linalg.norm(
        vectors[has_variance], axis=1, keepdims=True
    )
    coefficients = (vectors @ vectors.T).clip(-1, 1)
    correlated_mask = (
        pair_mask
        & np.outer(has_variance, has_variance)
        & (np.abs(coefficients).round(9) >= min_abs_corr)
    )
    shared_counts = (presence @ presence.T).astype(np.int64)
    return _build_pair_table(
        names, correlated_mask, n_shared=shared_counts, correlation=coefficients
    )
