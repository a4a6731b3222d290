"""Near-duplicate document detection with bottom-k MinHash sketches (Broder, 1997).

1. A single hash function maps each shingle to 64 bits. A sketch holds a document's k smallest.
2. Sketch hashes are counted across the corpus, and each document is indexed under its rarest ones
   (prefix filtering): just enough that two sketches with a passing estimate must overlap there.
3. A sketch is too coarse to distinguish a mostly boilerplate page from a duplicate, so documents in
   oversized posting lists are reindexed on their full shingle sets using an exact bound. Pages with
   too much unique text are pruned from their template's posting lists.
4. Overlapping documents are compared in cells of bounded size. The k smallest hashes in the union
   of two sketches estimate their similarity. Only candidates that pass are joined to their texts
   and verified on full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from proteotally.llm.batches import (
    to_list_array,
    flatten_list_array,
    map_groups,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    iter_key_groups,
    iter_text_slices,
    configure_arrow_batch_size,
)
from proteotally.llm.cells import (
    CELL_KEYS,
    LEFT,
    RIGHT,
    InvertedLists,
    assign_components,
    fill_cells,
)
from proteotally.llm.tokens import (
    NON_WHITESPACE_CLASSES,
    GOLDEN_RATIO,
    mix64,
    split,
    texts_to_bytes,
)
from proteotally.operators.bloom import BloomFilter
from proteotally.session import get_parallelism
from proteotally.workspace import release_materialized, materialize

# Indexing a few extra hashes per document lets us skip pairs sharing fewer posting lists than this.
OVERLAP_LISTS = 4
VALUES_PER_SHARD = 1_000_000
SETTLED_CLASS_SIZE = 64
FULL_SET_THRESHOLD = 1 << 31
EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingles have Jaccard similarity >= ``percent``.

    ``miss_rate`` bounds the sketches' false negative rate for a pair at exactly that similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-6

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of hashes in a full union sketch that a pair must share to pass."""
        if self.sketch_size == FULL_SET_THRESHOLD:
            return FULL_SET_THRESHOLD
        size = self.sketch_size
        probability = self.percent / 100
        cdf = 0.0
        for n_shared in range(size):
            cdf += (
                math.comb(size, n_shared)
                * probability**n_shared
                * (1 - probability) ** (size - n_shared)
            )
            if cdf > self.miss_rate:
                return max(n_shared, 1)
        return size


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Takes ``doc_id`` and ``text`` and returns ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id in the component, and only that document is ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single
    shingle; a null or blank text has no shingles and matches nothing. Rows with the same id are
    treated as one document, which is linked through each of its texts and reports the largest
    shingle count. Rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows. Texts are never truncated, so memory use is proportional to text length.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.selectExpr("bigint(doc_id) AS id", "text").filter(
        "id IS NOT NULL"
    )
    sketches = _build_sketches(texts, similarity)
    shingle_counts = materialize(
        sketches.groupBy("id").agg(F.max("size").alias("n_shingles"))
    )
    exact_duplicates = materialize(_find_exact_duplicates(sketches))
    index = InvertedLists(
        _build_postings(sketches, exact_duplicates, similarity).drop("n_rarer")
    )
    if index.is_crowded:
        index = _reindex_oversized_lists(index, texts, exact_duplicates, similarity)

    find_links = partial(
        _find_verified_links, sketches=sketches, texts=texts, similarity=similarity
    )
    links = exact_duplicates.select("id", "original")
    large_components = None
    if index.is_crowded:
        initial_components = materialize(
            assign_components(find_links(index.crowd_cells()))
        )
        large_components = initial_components.filter(
            col("class_size") >= SETTLED_CLASS_SIZE
        )
        links = links.union(initial_components.select("id", "class_id"))
    components = assign_components(
        links.union(find_links(index.cells(large_components, similarity.percent / 100)))
    )
    release_materialized(sketches, exact_duplicates, index.postings, index.items)
    return shingle_counts.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(class_id, id) AS component_id",
        "coalesce(class_id, id) = id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document kept by :func:`find_near_duplicates`.

    Most documents are kept and have a single row; a Bloom filter lets these bypass the shuffle.
    """
    rows = documents.selectExpr("bigint(doc_id) AS id", "struct(*) AS row").filter(
        "id IS NOT NULL"
    )
    dropped_ids = (
        find_near_duplicates(documents, similarity)
        .filter("NOT kept")
        .select("doc_id", "kept")
    )
    repeated_ids = (
        rows.groupBy("id").count().filter("count > 1").selectExpr("id", "true AS kept")
    )
    affected_ids = materialize(repeated_ids.union(dropped_ids))
    bloom = BloomFilter(affected_ids)
    retained_rows = bloom.passed(rows).join(
        affected_ids.filter("NOT kept"), "id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(xxhash64("row.text"))
    )
    deduplicated = (
        retained_rows.withColumn("nth", row_number).filter("nth = 1").drop("nth")
    )
    return bloom.stopped(rows).union(deduplicated).select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    data, byte_offsets = texts_to_bytes(texts)
    words = split(data.lower(), byte_offsets, NON_WHITESPACE_CLASSES)
    word_hashes = words.hashes()
    remaining = words.remaining()
    shingles = word_hashes
    for step in range(1, shingle_words):
        shingles = shingles * GOLDEN_RATIO + np.roll(word_hashes, -step) * (
            remaining > step
        )
    n_words = np.diff(words.offsets)
    sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
    values = mix64(shingles[concat_ranges(words.offsets[:-1], sizes)]).view(np.int64)
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = values != np.roll(values, 1)
    is_first[offsets[:-1][sizes > 0]] = True
    return values[is_first], sizes_to_offsets(is_first)[offsets]


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "id bigint, size bigint, digest binary, chunk bigint, sketch array<bigint>"
    return materialize(
        texts.mapInArrow(partial(_sketch_batches, similarity=similarity), schema)
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    )
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        values, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
        sketch_sizes = np.minimum(np.diff(offsets), similarity.sketch_size)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "size": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(hashes)
                    for hashes in np.split(values, offsets[1:-1])
                ],
                "chunk": np.full(len(chunk), chunk_id),
                "sketch": to_list_array(
                    values[concat_ranges(offsets[:-1], sketch_sizes)],
                    sizes_to_offsets(sketch_sizes),
                ),
            }
        )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``digest, id, original`` for documents with the same shingle set as a smaller id."""
    digests = sketches.filter("size > 0").select("digest", "id")
    id_ranges = digests.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    originals = materialize(id_ranges.filter("original < last").drop("last"))
    return digests.join(originals, "digest").filter("id != original")


def _build_postings(
    sketches: DataFrame, exact_duplicates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the sketch hashes and index each distinct shingle set under its rarest ones.

    Counts are pre-aggregated per chunk of documents, summed by shard and sent back to the chunks.
    This limits skew: even the most frequent hash adds only one entry per chunk to its shard.
    """
    total_sketch_size = F.sum(least("size", lit(similarity.sketch_size)))
    n_values = sketches.select(total_sketch_size).first()[0] or 0
    n_shards = max(
        4 * get_parallelism(sketches.sparkSession), n_values // VALUES_PER_SHARD
    )
    counts_schema = "chunk bigint, hashes array<bigint>, counts array<bigint>"
    partial_counts = sketches.select("chunk", "sketch").mapInArrow(
        partial(_count_hashes_by_chunk, n_shards=n_shards),
        f"shard bigint, {counts_schema}",
    )
    totals = map_groups(partial_counts, ["shard"], _sum_shard_counts, counts_schema)
    rarest_hashes = (
        sketches.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, chunk_totals: _select_rarest_hashes(
                chunk, chunk_totals, similarity
            ),
            "id bigint, digest binary, size bigint, need bigint, hashes array<bigint>, n_unique bigint",
        )
    )
    deduplicated = rarest_hashes.join(
        exact_duplicates, ["id", "digest"], "left_anti"
    ).dropDuplicates(["id", "digest"])
    return deduplicated.selectExpr(
        "*", "posexplode(hashes) AS (place, key)"
    ).selectExpr("id", "key", "size", "need", "n_unique + place AS n_rarer")


def _reindex_oversized_lists(
    index: InvertedLists,
    texts: DataFrame,
    exact_duplicates: DataFrame,
    similarity: SimilarityConfig,
) -> InvertedLists:
    """Rebuild the oversized posting lists from their documents' full shingle sets.

    Hashes rarer than two sets' first common hashes cannot be shared. If the ratio of these to the
    remaining hashes is a for one set and b for the other, the Jaccard similarity is at most
    1 / (1 + a + b). A posting is pruned if this bound is below the threshold even when paired with
    the smallest ratio in its list (positional filtering; Xiao et al., 2008).
    """
    texts_to_reindex = fill_cells(
        index.postings.filter("blocks > 1").select("id").distinct(), texts
    )
    full_set_config = replace(similarity, sketch_size=FULL_SET_THRESHOLD)
    full_sets = _build_sketches(texts_to_reindex, full_set_config)
    n_unshared = greatest(col("n_rarer") - (OVERLAP_LISTS - 1), lit(0))
    odds = n_unshared / (col("size") - n_unshared)
    exact_postings = materialize(
        _build_postings(full_sets, exact_duplicates, full_set_config)
    )
    release_materialized(full_sets)
    min_odds = materialize(
        exact_postings.groupBy("key").agg(F.min(odds).alias("least_odds"))
    )
    candidate_postings = exact_postings.join(min_odds, "key").filter(
        (1 + odds + col("least_odds")) * similarity.percent <= 100 + EPSILON
    )
    columns = ["id", "key", "size", "need"]
    rekeyed_postings = candidate_postings.withColumn("key", xxhash64("key")).select(
        *columns
    )
    new_index = InvertedLists(
        index.postings.filter("blocks <= 1").select(*columns).union(rekeyed_postings)
    )
    release_materialized(exact_postings, min_odds, index.postings, index.items)
    return new_index


def _count_hashes_by_chunk(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_key_groups(batches, ["chunk"]):
        hashes, counts = np.unique(
            flatten_list_array(chunk["sketch"])[0], return_counts=True
        )
        shard_order = np.argsort(hashes % n_shards)
        shards, sizes = np.unique(hashes % n_shards, return_counts=True)
        yield pa.record_batch(
            {
                "shard": shards,
                "chunk": np.full(len(shards), chunk["chunk"][0].as_py()),
                "hashes": to_list_array(hashes[shard_order], sizes_to_offsets(sizes)),
                "counts": to_list_array(counts[shard_order], sizes_to_offsets(sizes)),
            }
        )


def _sum_shard_counts(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the corpus-wide counts of each chunk's hashes, omitting those that occur only once."""
    hashes, offsets = flatten_list_array(shard["hashes"])
    codes = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(codes, flatten_list_array(shard["counts"])[0]).astype(
        np.int64
    )[codes]
    is_repeated = totals > 1
    offsets = sizes_to_offsets(is_repeated)[offsets]
    return pa.record_batch(
        {
            "chunk": shard["chunk"],
            "hashes": to_list_array(hashes[is_repeated], offsets),
            "counts": to_list_array(totals[is_repeated], offsets),
        }
    ).filter(np.diff(offsets) > 0)


def _select_rarest_hashes(
    chunk: pa.Table, totals: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Select the hashes to index for each sketch by prefix filtering.

    If two sketches share s hashes, the n rarest of those are among each one's size - s + n rarest.
    """
    hashes, offsets = flatten_list_array(chunk["sketch"])
    distinct_hashes, codes = np.unique(hashes, return_inverse=True)
    counts = np.ones(len(distinct_hashes), np.int64)
    if len(totals):
        repeated_indices = distinct_hashes.searchsorted(
            flatten_list_array(totals["hashes"])[0]
        )
        counts[repeated_indices] = flatten_list_array(totals["counts"])[0]
    doc_indices = offsets_to_parent_indices(offsets)
    sketch_sizes = np.diff(offsets)
    min_shared = np.minimum(
        -(-sketch_sizes * similarity.percent // 100), similarity.least_shared
    )
    required_overlap = np.clip(min_shared, 1, OVERLAP_LISTS)
    rarity_order = np.lexsort((counts[codes], doc_indices))
    prefix_indices = rarity_order[
        np.arange(len(hashes))
        < (offsets[1:] - min_shared + required_overlap)[doc_indices]
    ]
    prefix_indices = prefix_indices[counts[codes[prefix_indices]] > 1]
    n_postings = np.bincount(doc_indices[prefix_indices], minlength=len(chunk))
    return (
        chunk.select(["id", "digest", "size"])
        .append_column("need", pa.array(required_overlap))
        .append_column(
            "hashes",
            to_list_array(hashes[prefix_indices], sizes_to_offsets(n_postings)),
        )
        .append_column(
            "n_unique", pa.array(np.diff(sizes_to_offsets(counts[codes] == 1)[offsets]))
        )
        .filter(n_postings >= required_overlap)
    )


def _find_verified_links(
    cells: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    cell_sketches = fill_cells(cells, sketches.select("id", "size", "sketch"))
    filter_candidates = partial(_filter_candidate_rows, similarity=similarity)
    candidates = map_groups(
        cell_sketches, CELL_KEYS, filter_candidates, cells.schema.toNullable()
    ).distinct()
    verify = partial(_find_cell_links, similarity=similarity)
    return map_groups(
        fill_cells(candidates, texts), CELL_KEYS, verify, "one bigint, other bigint"
    )


def _iter_unseen_pairs(cell: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left-side row index with a mask of the right-side rows not yet paired with it."""
    sides = cell["side"].to_numpy()
    is_unseen = sides != LEFT
    for row in np.flatnonzero(sides != RIGHT):
        is_unseen[row] = False
        yield row, is_unseen


def _filter_candidate_rows(
    cell: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Return the rows of a cell that pass the sketch estimate with at least one other row."""
    is_candidate = np.zeros(len(cell), bool)
    if len(cell) > 1:
        sets = _CellSets(
            *flatten_list_array(cell["sketch"]), cell["size"].to_numpy(), similarity
        )
        for row, is_unseen in _iter_unseen_pairs(cell):
            matches = sets.likely(
                row, np.flatnonzero(is_unseen & ~(is_candidate & is_candidate[row]))
            )
            is_candidate[matches] = True
            is_candidate[row] |= len(matches) > 0
    return cell.select(["id", *CELL_KEYS, "side"]).filter(is_candidate)


def _find_cell_links(
    cell: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch | None:
    """Return verified links that form a spanning forest of the cell's similarity graph."""
    values, offsets = shingle_sets(cell["text"], similarity.shingle_words)
    sets = _CellSets(values, offsets, np.diff(offsets), similarity)
    ids = cell["id"].to_numpy()
    components = np.arange(len(cell))
    links = []
    for row, is_unseen in _iter_unseen_pairs(cell):
        matches = sets.similar(
            row, np.flatnonzero(is_unseen & (components != components[row]))
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            links += [(ids[row], other_id) for other_id in ids[matches[first_indices]]]
            components[np.isin(components, matched_components)] = components[row]
    return (
        pa.record_batch(list(np.transpose(links)), ["one", "other"]) if links else None
    )


class _CellSets:
    """A cell's shingle sets or sketches, dictionary-encoded in hash order, with full set sizes."""

    def __init__(
        self,
        values: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        similarity: SimilarityConfig,
    ):
        self.similarity = similarity
        self.offsets, self.sizes = offsets, sizes
        self.codes = np.unique(values, return_inverse=True)[1]
        self.places = np.arange(similarity.sketch_size)
        padding = len(values)
        sketch_codes = self.codes.take(offsets[:-1, None] + self.places, mode="clip")
        self.sketches = np.where(self.places < sizes[:, None], sketch_codes, padding)
        self.marked = np.zeros(padding + 1, bool)

    def likely(self, one: int, others: np.ndarray) -> np.ndarray:
        """Return the ``others`` that pass the size filter and sketch estimate against ``one``."""
        size = self.sizes[one]
        sizes = self.sizes[others]
        percent = self.similarity.percent
        others = others[
            100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)
        ]
        if len(others):
            others = others[self._estimate_passes(self.sketches[one, :size], others)]
        return others

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Return the ``others`` passing :meth:`likely` and the exact Jaccard test (needs full sets)."""
        if len(others := self.likely(one, others)):
            own = self.codes[self.offsets[one] : self.offsets[one + 1]]
            sizes = self.sizes[others]
            is_shared = self._held_by(
                own, self.codes[concat_ranges(self.offsets[others], sizes)]
            )
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
            )
            others = others[
                100 * n_shared
                >= self.similarity.percent * (len(own) + sizes - n_shared)
            ]
        return others

    def _estimate_passes(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        sketch_size = len(self.places)
        other_sketches = self.sketches[others]
        is_shared = self._held_by(sketch, other_sketches)
        n_shared_before = is_shared.cumsum(axis=1) - is_shared
        union_rank = self.places + sketch.searchsorted(other_sketches) - n_shared_before
        n_shared = (is_shared & (union_rank < sketch_size)).sum(axis=1)
        union_size = np.minimum(
            len(sketch) + self.sizes[others] - n_shared, sketch_size
        )
        return n_shared * sketch_size >= self.similarity.least_shared * union_size

    def _held_by(self, own: np.ndarray, codes: np.ndarray) -> np.ndarray:
        self.marked[own] = True
        is_member = self.marked[codes]
        self.marked[own] = False
        return is_member
