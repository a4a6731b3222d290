"""Importance resampling keeps prose, drops low-quality text, and samples in proportion to weight."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from proteotally.llm.quality import drop_low_quality, gumbel_top_k, select_by_quality
from proteotally.llm.queries import read_corpus_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_words,
    read_table_as_dict,
    table,
)
from tests.support import rows


def test_accuracy_on_held_out_labels(spark, medium_study):
    documents, labels = (
        read_corpus_table(spark, medium_study, name) for name in ("documents", "labels")
    )
    selection = select_by_quality(documents, labels.filter("doc_id % 2 = 0"))
    kept_by_id = dict(rows(selection, "doc_id", "kept"))
    quality = read_table_as_dict(medium_study, "labels", "doc_id", "quality")
    confusion = Counter(
        (label, kept_by_id[doc_id]) for doc_id, label in quality.items() if doc_id % 2
    )
    assert len(kept_by_id) == documents.count()
    assert confusion[1, True] >= 0.98 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.9 * (confusion[0, True] + confusion[0, False])


def test_weights_match_reference_and_flat_weights_make_selection_seed_dependent(
    spark, small_study
):
    def hash_ngrams(text: str) -> list[int]:
        tokens = re.findall(
            rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+", text.encode()
        )
        golden_ratio = 0x9E3779B97F4A7C15
        unigrams = [
            golden_ratio if token == previous else xxhash.xxh3_64_intdigest(token)
            for previous, token in zip([None, *tokens], tokens)
        ]
        bigrams = [
            (left * golden_ratio + right) % 2**64
            for left, right in zip(unigrams, unigrams[1:])
        ]
        return [value >> 48 for value in unigrams + bigrams]

    texts = read_table_as_dict(small_study, "documents", "doc_id", "text")
    quality = read_table_as_dict(small_study, "labels", "doc_id", "quality")
    ngrams = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    raw = Counter(bucket for buckets in ngrams.values() for bucket in buckets)
    target = Counter(
        bucket for doc_id in ngrams if quality.get(doc_id) for bucket in ngrams[doc_id]
    )
    scale = target.total() / raw.total()
    log_ratios = {
        bucket: math.log((target[bucket] + 20) / (raw[bucket] * scale + 20))
        for bucket in raw
    }
    expected = {
        n: 8 * sum(map(log_ratios.get, buckets)) / (len(buckets) + 16)
        for n, buckets in ngrams.items()
    }
    tables = [
        read_corpus_table(spark, small_study, name) for name in ("documents", "labels")
    ]

    first, second = (
        select_by_quality(*tables, keep=99, passage_ngrams=8, seed=n) for n in (0, 1)
    )

    assert dict(rows(first, "doc_id", "log_weight")) == pytest.approx(
        expected, abs=1e-8
    )
    assert rows(first, "doc_id", "kept") != rows(second, "doc_id", "kept")


def test_top_k_sampling_is_weighted_and_deterministic(spark):
    weights = spark.range(40_000).withColumn("log_weight", col("id") % 2 * math.log(3))
    sampled = rows(gumbel_top_k(weights, ["id"], 2_000).filter("kept"), "id")
    assert len(sampled) == 2_000
    assert sum(row_id % 2 for (row_id,) in sampled) / 2_000 == pytest.approx(
        0.745, abs=0.03
    )
    assert (
        rows(gumbel_top_k(weights.repartition(3), ["id"], 2_000).filter("kept"), "id")
        == sampled
    )


def test_drop_low_quality_keeps_only_sampled_rows_without_shuffling_text(
    spark, small_study
):
    documents, labels = (
        read_corpus_table(spark, small_study, name) for name in ("documents", "labels")
    )
    options = {"keep": 70, "seed": 3}

    filtered_df = drop_low_quality(documents, labels, **options)

    sample = rows(
        select_by_quality(documents, labels, **options).filter("kept"), "doc_id"
    )
    assert len(sample) == 70 and rows(filtered_df, "doc_id") == sample
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_drop_low_quality_handles_edge_case_rows(spark):
    rng = random.Random(8)
    high_quality = [(n, " ".join(generate_words(rng, 200))) for n in range(60)]
    # The low-quality documents are deliberately corrupted.
    low_quality = [(n, " $$$ ".join(generate_words(rng, 100))) for n in range(60, 80)]
    edge_cases = [
        high_quality[0],
        (None, high_quality[1][1]),
        (90, " ".join(generate_words(rng, 60_000))),
    ]
    low_quality += [(91, None), (92, " "), (1, low_quality[0][1])]
    documents = table(spark, DOCUMENTS_SCHEMA, high_quality + low_quality + edge_cases)
    labels = [(n, int(n < 60)) for n in range(0, 80, 2)] + [
        (0, 1),
        (3, None),
        (None, 0),
    ]

    filtered_df = drop_low_quality(documents, table(spark, LABELS_SCHEMA, labels))

    assert filtered_df.columns == documents.columns
    assert Counter(rows(filtered_df, "doc_id", "text")) == Counter(
        high_quality + edge_cases
    )


def test_weights_are_equal_without_labels_and_empty_input_returns_no_rows(spark):
    documents = table(spark, DOCUMENTS_SCHEMA, enumerate("abcd"))
    no_labels = table(spark, LABELS_SCHEMA, [])
    actual = rows(
        select_by_quality(documents, no_labels, keep=3), "rank", "log_weight", "kept"
    )
    assert actual == [(1, 0, True), (2, 0, True), (3, 0, True), (4, 0, False)]
    assert rows(select_by_quality(table(spark, DOCUMENTS_SCHEMA, []), no_labels)) == []
