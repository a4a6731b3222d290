"""Test MinHash near-duplicate clusters against an all-pairs comparison of shingle sets."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from proteotally.llm import cells, queries
from proteotally.llm import near_duplicates as minhash
from proteotally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    shingle_sets,
)
from proteotally.workspace import materialize
from proteotally.operators import bloom
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_words,
    read_table_as_dict,
    table,
)
from tests.support import rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\v\x1c\xa0", max_size=30)),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_match_brute_force(texts, width):
    values, offsets = shingle_sets(
        pa.array(["skipped", *texts], pa.string())[1:], width
    )
    actual = [set(values[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [brute_force.get_shingles(text, width) for text in texts]
    assert sum(map(len, actual)) == len(values)
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_minhash_dedup_query_matches_brute_force(spark, medium_study):
    expected = brute_force.near_duplicates(
        read_table_as_dict(medium_study, "documents", "doc_id", "text"), 2
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert rows(queries.minhash_dedup(spark, medium_study)) == expected


def test_handles_large_clusters_chains_and_boilerplate_with_small_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "BLOCK_ITEMS", 16)
    rng = random.Random(1)
    original = generate_words(rng, 150)
    footer = generate_words(rng, 80)
    long_text = generate_words(rng, 900)

    def mutate_original(rate: float) -> list[str]:
        return [
            f"x{rng.random()}" if rng.random() < rate else word for word in original
        ]

    variants = [mutate_original(rng.uniform(0, 0.09)) for _ in range(220)]
    with_footer = [
        generate_words(rng, rng.randrange(4, 40)) + footer for _ in range(90)
    ]
    sliding_windows = [long_text[start : start + 300] for start in range(0, 600, 25)]
    texts = [
        " ".join(words)
        for words in variants + with_footer + sliding_windows + [original] * 100
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts)), -50))

    result_df = find_near_duplicates(
        table(spark, DOCUMENTS_SCHEMA, texts.items()), SimilarityConfig(shingle_words=2)
    )

    assert rows(result_df) == brute_force.near_duplicates(texts, 2)


@pytest.mark.parametrize(
    ("n_own_words", "has_bare_page"), [(120, False), (60, False), (60, True)]
)
def test_cell_assignments_scale_linearly_for_pages_sharing_a_template(
    spark, monkeypatch, n_own_words, has_bare_page
):
    template = [f"t{n}" for n in range(400 - n_own_words)]
    row_counts = Counter()
    page_words = {
        page_id: [f"p{page_id}w{n}" for n in range(n_own_words)]
        for page_id in range(1, 4_001)
    }
    page_words |= {-page_id: page_words[page_id][:-5] for page_id in range(1, 101)} | (
        {0: []} if has_bare_page else {}
    )

    def fill_cells_spy(assignments_df, items_df):
        if "side" in assignments_df.columns:
            assignments_df = materialize(assignments_df)
            row_counts[items_df.columns[-1]] += assignments_df.count()
        return cells.fill_cells(assignments_df, items_df)

    monkeypatch.setattr(minhash, "fill_cells", fill_cells_spy)
    pages_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (page_id, " ".join(template + words))
            for page_id, words in page_words.items()
        ],
    )
    actual = dict(rows(find_near_duplicates(pages_df), "doc_id", "component_id"))

    if has_bare_page:
        assert actual == dict.fromkeys(page_words, -100) and row_counts[
            "text"
        ] <= row_counts["sketch"] < 3 * len(page_words)
    else:
        assert actual == {
            page_id: -abs(page_id) if page_id <= 100 else page_id
            for page_id in page_words
        }
        assert 200 <= row_counts["text"] <= row_counts["sketch"] < 250


def test_skips_pairs_within_resolved_cluster_and_bounds_cell_size(spark):
    postings_df = spark.range(5_000).selectExpr(
        "id", "1L AS key", "10 AS size", "1 AS need"
    )
    inverted_lists = cells.InvertedLists(postings_df)
    assert inverted_lists.crowd_cells().filter("id > 0").count() == 4_999
    resolved_df = spark.range(1, 5_000).withColumn("class_id", lit(1))
    cell_sizes = [
        n
        for *_, n in inverted_lists.cells(resolved_df)
        .groupBy(*cells.CELL_KEYS)
        .count()
        .collect()
    ]
    assert (
        sum(cell_sizes) == 4_999 + len(cell_sizes)
        and max(cell_sizes) < 1.5 * cells.BLOCK_ITEMS
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    long_doc_words = [f"w{n}" for n in range(300_000)]
    documents = [
        (1, "a b c d e f g h i"),
        (2, "A\tb  c d e f g H\n"),
        (3, "x a b c d e f g h y z"),
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "Too short"),
        (8, "too SHORT"),
        (8, "too SHORT"),
        (9, "É"),
        (10, "é"),
        (11, " ".join(long_doc_words)),
        (12, " ".join(long_doc_words[:240_000] + ["tail"] * 9)),
        (13, " ".join(long_doc_words[50_000:])),
        (14, "é"),
        (14, "too short"),
        (None, "a b c d e f g h i"),
    ]
    actual = rows(find_near_duplicates(table(spark, DOCUMENTS_SCHEMA, documents)))
    assert [row[2] for row in actual] == [1, 1, 3, 4, 5, 6, 7, 7, 9, 7, 11, 12, 11, 7]
    assert [row[1] for row in actual[:11]] == [5, 4, 7, 0, 0, 0, 1, 1, 1, 1, 299_996]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 256)
    ids_df = spark.range(10_000)
    bloom_filter = bloom.BloomFilter(spark.range(2_000))
    positives = rows(bloom_filter.passed(ids_df))
    negatives = rows(bloom_filter.stopped(ids_df))
    assert sorted(positives + negatives) == rows(ids_df)
    assert min(negatives) >= (2_000,) and 2_000 < len(positives) < 2_500


def test_drop_near_duplicates_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 1)
    rng = random.Random(2)
    unique_docs = [
        (doc_id, " ".join(generate_words(rng, 40))) for doc_id in range(60)
    ] + [(60, None), (61, "")]
    duplicate_docs = [(100 + doc_id, text) for doc_id, text in unique_docs[:30]]
    repeated_or_null_id_docs = [
        unique_docs[40],
        unique_docs[60],
        duplicate_docs[0],
        (None, "without an id"),
    ]
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, unique_docs + duplicate_docs + repeated_or_null_id_docs
    )

    result_df = drop_near_duplicates(documents_df)

    assert (
        result_df.dtypes == documents_df.dtypes
        and rows(result_df, "doc_id", "text") == unique_docs
    )


def test_handles_empty_input(spark):
    assert rows(find_near_duplicates(table(spark, DOCUMENTS_SCHEMA, []))) == []
