"""Near-duplicate detection for embeddings, using a similarity join on spherical-cap filters.

Identical vectors are deduplicated into one row with a copy count. Each vector is list-decoded into
the filters it passes, and sign sketches prune candidates that share a filter by chance. Remaining
candidates are grouped into bounded cells, where their cosine similarities are verified. In a hot
filter, vectors within half the threshold angle of the centroid form a clique by the triangle
inequality, so their links are counted without pairwise comparison. A vector with no duplicate or
candidate match is never shuffled or materialized.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    count,
    hypot,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from proteotally.functions.scores import uniform_hash
from proteotally.llm.batches import (
    to_list_array,
    flatten_list_array,
    map_groups,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from proteotally.llm.cap_filters import (
    FILTERS_PER_CODE,
    CapFilters,
    design_filters,
    estimate_max_cap,
)
from proteotally.llm.cells import (
    CELL_KEYS,
    LEFT,
    RIGHT,
    InvertedLists,
    assign_components,
    fill_cells,
)
from proteotally.llm.sign_sketches import SKETCH_WORDS, SignSketches, design_sketches
from proteotally.llm.vectors import (
    to_scaled_matrix,
    compute_cosine_similarities,
    filter_valid_embeddings,
    normalize_rows,
    deduplicate_by_id,
)
from proteotally.operators.bloom import BloomFilter
from proteotally.operators.components import find_component_roots
from proteotally.session import get_parallelism
from proteotally.workspace import release_materialized, materialize

# Approximate number of vectors sampled to choose the cap size.
VECTOR_SAMPLE_SIZE = 512
DECODE_BATCH_ROWS = 4096
KEYS_PER_SHARD = 1_000_000
# Maximum number of postings per key that one batch of vectors sends to the key's shard.
HOT_KEY_THRESHOLD = 16
# Fraction of the miss-rate budget allocated to the sketches. The filters get the remainder.
SKETCH_MISS_RATE_FRACTION = 0.25
# Rounding tolerance: matrix products this close to a threshold may fall on the wrong side of it.
EPSILON = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    *,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each distinct, non-null ``vec_id``.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at least
    ``cosine``. About ``miss_rate`` of the pairs exactly at the threshold are missed, and far fewer
    above it. ``component_id`` is the smallest id in the connected component, and that vector is
    marked ``kept``. Rows dropped by ``vectors.get_valid_vectors`` have no links. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0.8 <= cosine < 1 - EPSILON:
        raise ValueError("cosine must be at least 0.8 and below 1")
    vectors, canonical_ids, n_vectors = _deduplicate_vectors(embeddings)
    signs = design_sketches(cosine, SKETCH_MISS_RATE_FRACTION * miss_rate, seed)
    cap = estimate_max_cap(n_vectors, _sample_unit_vectors(vectors, n_vectors))
    filters = design_filters(cap, cosine, miss_rate - signs.miss_rate, seed)
    n_keys = n_vectors * filters.codes * FILTERS_PER_CODE
    n_shards = max(
        4 * get_parallelism(embeddings.sparkSession), n_keys // KEYS_PER_SHARD
    )
    packed_keys = vectors.select("id", "vector").mapInArrow(
        partial(_compute_filter_keys, filters=filters, signs=signs, n_shards=n_shards),
        "shard bigint, part bigint, size int, keys array<int>, ids array<bigint>,"
        " sketches array<bigint>",
    )
    filter_candidates = partial(_filter_candidate_postings, signs=signs)
    postings = map_groups(
        packed_keys,
        ["shard", "part"],
        filter_candidates,
        "id bigint, key bigint, size int",
    )
    inverted_lists = InvertedLists(postings.distinct().withColumn("need", lit(1)))

    # Each `id, n_links, root` row holds a partial link count and a vector in the same component.
    partial_links = vectors.selectExpr("id", "copies - 1 AS n_links", "id AS root")
    cliques = None
    if inverted_lists.is_crowded:
        cliques = _find_cliques(
            fill_cells(inverted_lists.items.where("crowded"), vectors), cosine
        )
        partial_links = partial_links.union(cliques)
    verified_links = map_groups(
        fill_cells(inverted_lists.cells(cliques), vectors).withColumn(
            "length", size("vector")
        ),
        [*CELL_KEYS, "length"],
        partial(_find_cell_links, cosine=cosine),
        "id bigint, n_links bigint, root bigint",
    )
    partial_links = materialize(
        partial_links.union(verified_links).where("n_links > 0")
    )
    release_materialized(inverted_lists.postings, inverted_lists.items)

    link_counts = partial_links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = link_counts.join(
        assign_components(partial_links.select("id", "root")), "id", "left"
    )
    ids = embeddings.selectExpr("bigint(vec_id) AS vec_id").dropna().distinct()
    ids = ids.join(canonical_ids, "vec_id", "left").selectExpr(
        "vec_id", "coalesce(id, vec_id) AS id"
    )
    return ids.join(materialize(linked), "id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_id, id) AS component_id",
        "coalesce(class_id, id) = vec_id AS kept",
    )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the distinct vectors, a canonical id mapping and the number of distinct vectors.

    The vectors have columns ``id, vector, copies``, and the mapping has ``vec_id, id`` for each
    duplicate. Only rows with a repeated id or digest, plus Bloom filter false positives, are grouped.
    """
    rows = filter_valid_embeddings(embeddings)
    digest = struct(xxhash64("vector"), xxhash64(lit(1), "vector")).alias("digest")
    digests = materialize(rows.select("id", digest))
    duplicate_keys = {
        key: digests.groupBy(key).count().where("count > 1") for key in ("id", "digest")
    }
    duplicates = digests.join(materialize(duplicate_keys["digest"]), "digest")
    bloom = BloomFilter(
        materialize(duplicates.select("id").union(duplicate_keys["id"].select("id")))
    )
    candidates = materialize(deduplicate_by_id(bloom.passed(rows)).select("*", digest))
    representatives = materialize(
        candidates.groupBy("digest").agg(F.min("id").alias("id"), count("*"))
    )
    deduplicated = candidates.join(representatives, "id").drop("digest")
    vectors = (
        bloom.stopped(rows)
        .selectExpr("*", "1L AS copies")
        .union(materialize(deduplicated))
    )
    canonical_ids = candidates.selectExpr("id AS vec_id", "digest").join(
        representatives, "digest"
    )
    return (
        vectors,
        canonical_ids.select("vec_id", "id"),
        bloom.stopped(digests).count() + representatives.count(),
    )


def _sample_unit_vectors(vectors: DataFrame, n_vectors: int) -> list[np.ndarray]:
    sample = vectors.where(uniform_hash("id") * n_vectors < VECTOR_SAMPLE_SIZE).select(
        "vector"
    )
    batches = _split_batches_by_dimension(
        sample.toArrow().combine_chunks().to_batches()
    )
    return [normalize_rows(to_scaled_matrix(batch["vector"])) for batch in batches]


def _compute_filter_keys(
    batches: Iterator[pa.RecordBatch],
    filters: CapFilters,
    signs: SignSketches,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the vectors' filter keys, packed by shard, each with its vector's id and sketch.

    A key that is hot within a batch is already known to be shared. Its postings are grouped under
    the batch id in ``part``, and its shard receives only a marker posting with a null id. This
    prevents any single key from overloading a shard.
    """
    for batch_id, batch in enumerate(
        _split_batches_by_dimension(batches),
        1 + (TaskContext.get().partitionId() << 32),
    ):
        unit_vectors = normalize_rows(to_scaled_matrix(batch["vector"]))
        rows, keys = map(np.concatenate, zip(*filters.passed_by(unit_vectors)))
        sketches = signs.of(unit_vectors)
        is_hot = _occurs_more_than(HOT_KEY_THRESHOLD, keys)
        hot_keys = np.unique(keys[is_hot])
        marker_rows = np.full(len(hot_keys), -1)
        postings_by_part = {
            0: (
                np.append(rows[~is_hot], marker_rows),
                np.append(keys[~is_hot], hot_keys),
            ),
            batch_id: (rows[is_hot], keys[is_hot]),
        }
        for part_id, (rows, keys) in postings_by_part.items():
            local_keys, shards = np.divmod(keys, n_shards)
            order = np.argsort(shards * (len(batch) + 1) + rows)
            shards, sizes = np.unique(shards, return_counts=True)
            rows = rows[order]
            offsets = sizes_to_offsets(sizes)
            yield pa.record_batch(
                {
                    "shard": shards,
                    "part": np.full(len(shards), part_id),
                    "size": np.full(len(shards), unit_vectors.shape[1], np.int32),
                    "keys": to_list_array(local_keys[order].astype(np.int32), offsets),
                    "ids": to_list_array(
                        batch["id"].take(pa.array(rows, mask=rows < 0)), offsets
                    ),
                    "sketches": to_list_array(
                        sketches[rows].ravel(), SKETCH_WORDS * offsets
                    ),
                }
            )


def _split_batches_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for group in (batch.filter(dims == dim) for dim in np.unique(dims)):
            yield from (
                group.slice(start, DECODE_BATCH_ROWS)
                for start in range(0, len(group), DECODE_BATCH_ROWS)
            )


def _occurs_more_than(threshold: int, keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    frequent_keys = pa.array(
        sorted_keys[threshold:][sorted_keys[threshold:] == sorted_keys[:-threshold]]
    )
    return pc.is_in(keys, frequent_keys).to_numpy(zero_copy_only=False)


def _filter_candidate_postings(
    shard: pa.RecordBatch, signs: SignSketches
) -> pa.RecordBatch:
    """Return ``id, key, size`` for the shard's postings that may have a match in their list.

    Only posting lists that are complete within this shard can be pruned by their sketches.
    """
    keys, offsets = flatten_list_array(shard["keys"])
    shared_indices = np.flatnonzero(_occurs_more_than(1, keys))
    shared_indices = shared_indices[keys[shared_indices].argsort()]
    postings = pa.record_batch(
        {
            "id": shard["ids"].flatten().take(shared_indices),
            "key": keys[shared_indices] + np.int64(shard["shard"][0].as_py() << 32),
            "size": shard["size"].take(
                offsets_to_parent_indices(offsets)[shared_indices]
            ),
        }
    )
    if shard["part"][0].as_py():
        return postings
    sketches = flatten_list_array(shard["sketches"])[0].reshape(-1, SKETCH_WORDS)
    keys = keys[shared_indices]
    sketches = sketches[shared_indices]
    is_partial = np.isin(
        keys, keys[postings["id"].is_null().to_numpy(zero_copy_only=False)]
    )
    complete_indices = np.flatnonzero(~is_partial)
    candidates = postings.take(
        complete_indices[
            signs.may_link(keys[complete_indices], sketches[complete_indices])
        ]
    )
    return pa.concat_batches(
        [postings.filter(is_partial).drop_null(), _rekey_by_member_hash(candidates)]
    )


def _rekey_by_member_hash(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Key each posting list by a hash of its ids, so identical lists can be deduplicated."""
    _, starts, lengths = np.unique(
        postings["key"], return_index=True, return_counts=True
    )
    list_hashes = np.add.reduceat(hash_array(postings["id"].to_numpy()), starts).view(
        np.int64
    )
    return postings.set_column(1, "key", pa.array(np.repeat(list_hashes, lengths)))


def _find_cliques(hot_items: DataFrame, cosine: float) -> DataFrame:
    """Return ``id, n_links, class_id`` for vectors forming a clique around their ``home`` centroid."""
    members = materialize(
        hot_items.select("id", "home", "size", "copies", _unit("vector").alias("unit"))
    )
    vector_sums = (
        members.select("home", "size", posexplode("unit"))
        .groupBy("home", "size", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("home", "size")
        .agg(sort_array(collect_list(struct("pos", "total"))).total.alias("total"))
    )
    centroids = materialize(
        vector_sums.select("home", "size", _unit("total").alias("centre"))
    )
    half_angle_cosine = math.cos(math.acos(cosine) / 2) + EPSILON
    clique_members = materialize(
        members.join(centroids, ["home", "size"])
        .where(_dot(col("unit"), col("centre")) >= half_angle_cosine)
        .drop("unit", "centre")
    )
    clique_stats = clique_members.groupBy("home", "size").agg(
        F.sum("copies").alias("n_near"), F.min("id").alias("class_id")
    )
    labelled_members = clique_members.join(materialize(clique_stats), ["home", "size"])
    return materialize(
        labelled_members.selectExpr("id", "n_near - copies AS n_links", "class_id")
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _unit(col_name: str) -> Column:
    norm = aggregate(col_name, lit(0.0), lambda acc, x: hypot(acc, x))
    return zip_with(col_name, array_repeat(norm, size(col_name)), try_divide)


def _find_cell_links(cell: pa.RecordBatch, cosine: float) -> pa.RecordBatch | None:
    sides = cell["side"].to_numpy()
    matrix = to_scaled_matrix(cell["vector"])
    left = np.flatnonzero(sides != RIGHT)
    right = np.flatnonzero(sides != LEFT)
    unit_vectors = normalize_rows(matrix)
    similarities = unit_vectors[left] @ unit_vectors[right].T
    row, column = np.nonzero(similarities >= cosine - EPSILON)
    src, dst = left[row], right[column]
    is_link = (src < dst) | (sides[src] == LEFT)
    if not is_link.any():
        return None
    borderline = np.flatnonzero(
        is_link & (similarities[row, column] < cosine + EPSILON)
    )
    is_link[borderline] = (
        compute_cosine_similarities(matrix[src[borderline]], matrix[dst[borderline]])
        >= cosine
    )
    src = src[is_link]
    dst = dst[is_link]
    copies = cell["copies"].to_numpy()
    n_links = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(cell))
    return pa.record_batch(
        {
            "id": cell["id"],
            "n_links": n_links.astype(np.int64),
            "root": cell["id"].take(find_component_roots(src, dst, len(cell))),
        }
    ).filter(n_links > 0)
