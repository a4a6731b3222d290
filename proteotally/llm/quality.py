"""Document quality filtering by importance resampling (DSIR; Xie et al., 2023).

The target text and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample without replacement.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, floor, lit, log, xxhash64

from proteotally.llm.batches import (
    offsets_to_parent_indices,
    make_text_udf,
    iter_text_slices,
    configure_arrow_batch_size,
)
from proteotally.llm.sampling import (
    deduplicate_labels,
    sample_labelled_documents,
    uniform_draw,
)
from proteotally.llm.tokens import (
    GOLDEN_RATIO,
    WORD_PUNCTUATION_CLASSES,
    split,
    texts_to_bytes,
)
from proteotally.operators.ranking import add_running_totals
from proteotally.workspace import materialize, temporary_stages

TARGET_EXAMPLES = 500_000
BUCKET_BITS = 16
# Additive smoothing: pseudo-counts that shrink the ratio of a low-count bucket towards 1.
PRIOR_COUNT = 20.0
# Weights are normalized to a passage of this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256
# Neutral n-grams added to every text so that very short texts cannot get extreme weights.
SMOOTHING_NGRAMS = 16


def select_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    keep: int | None = None,
    max_examples: int = TARGET_EXAMPLES,
    passage_ngrams: int = PASSAGE_NGRAMS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, text_hash, log_weight, sampling_key, rank, kept`` for each document.

    The target model is fitted on up to ``max_examples`` documents whose ``quality`` in ``labels``
    is 1. ``keep`` is the sample size and defaults to :func:`count_above_best_threshold`. Null
    labels are ignored, and null or blank texts have weight 0 and are never kept. Rows are
    deduplicated on ``doc_id`` (which may be null) and ``text``. Other columns are ignored, empty
    input returns no rows, and texts are never truncated.

    Weights are normalized to a passage of ``passage_ngrams`` n-grams. Smaller values flatten the
    weights, making the sample more dependent on ``seed``.
    """
    return _importance_resample(
        documents, labels, keep, max_examples, passage_ngrams, seed
    )[0]


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    keep: int | None = None,
    max_examples: int = TARGET_EXAMPLES,
    passage_ngrams: int = PASSAGE_NGRAMS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows, with all columns, of the documents kept by :func:`select_by_quality`.

    A sampling key can be recomputed from its row alone, so rows are filtered on the minimum sampled
    key and no text is shuffled. Documents that tie with that key are also kept.
    """
    with temporary_stages():
        options = keep, max_examples, passage_ngrams, seed
        selection, log_weight = _importance_resample(documents, labels, *options)
        min_key = selection.filter("kept").select(F.min("sampling_key")).first()[0]
    sampling_key = log_weight + _gumbel_noise(seed, "doc_id", xxhash64("text"))
    return (
        documents.limit(0)
        if min_key is None
        else documents.filter(sampling_key >= min_key)
    )


def fit_log_weight(
    documents: DataFrame, target: DataFrame, passage_ngrams: int
) -> Column:
    """Return a column with the log-likelihood ratio of ``text`` in ``target`` versus ``documents``.

    The value is ``-inf`` for a text without tokens. If the target has no tokens, it is 0 for all
    other texts.
    """
    raw_counts = _collect_bucket_counts(documents)
    target_counts = _collect_bucket_counts(target)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log((target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT))
    mean_log_ratio_udf = make_text_udf(
        lambda: partial(_mean_log_ratios, log_ratios=log_ratios), "double"
    )
    return passage_ngrams * mean_log_ratio_udf("text")


def count_above_best_threshold(weights: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the weight threshold that best separates labels 0 and 1.

    If several thresholds tie, the median is used. If either label is absent, all documents with a
    nonzero weight are counted.
    """
    histogram = (
        weights.filter(col("log_weight") > -math.inf)
        .join(labels, "doc_id", "left")
        .groupBy(floor("log_weight"))
        .agg(count("*"), count_if(col("label") == 1), count_if(col("label") == 0))
        .collect()
    )
    bin_edges, n_total, n_positive, n_negative = (
        np.array(sorted(histogram), np.int64).reshape(-1, 4).T
    )
    if not (n_positive.any() and n_negative.any()):
        return int(n_total.sum())
    thresholds = np.arange(bin_edges[0], bin_edges[-1] + 2)
    added_errors = np.append(0, np.cumsum(n_positive - n_negative))[
        bin_edges.searchsorted(thresholds)
    ]
    best_thresholds = thresholds[added_errors == added_errors.min()]
    return int(n_total[bin_edges >= best_thresholds[len(best_thresholds) // 2]].sum())


def gumbel_top_k(
    weights: DataFrame, id_columns: list[str], k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` rows by ``log_weight``, adding ``sampling_key``, 1-based ``rank`` and ``kept``.

    For a given seed, the noise depends only on ``id_columns``, which also break ties.
    """
    noise = _gumbel_noise(seed, *id_columns)
    keyed = weights.select(
        *id_columns, "log_weight", (col("log_weight") + noise).alias("key")
    )
    return add_running_totals(keyed, [], [desc("key"), *id_columns], lit(1)).select(
        *id_columns,
        "log_weight",
        col("key").alias("sampling_key"),
        (col("rank") + 1).alias("rank"),
        ((col("rank") < k) & (col("key") > -math.inf)).alias("kept"),
    )


def _importance_resample(
    documents: DataFrame,
    labels: DataFrame,
    keep: int | None,
    max_examples: int,
    passage_ngrams: int,
    seed: int,
) -> tuple[DataFrame, Column]:
    """Return the selection and the fitted log weight column used to sample it."""
    configure_arrow_batch_size(documents.sparkSession)
    labels = materialize(deduplicate_labels(labels, "quality"))
    target = sample_labelled_documents(
        documents, labels.filter("label = 1"), max_examples
    )
    log_weight = fit_log_weight(documents, target, passage_ngrams)
    weighted = documents.select("doc_id", xxhash64("text"), log_weight)
    weights = materialize(weighted.toDF("doc_id", "text_hash", "log_weight").distinct())
    sample_size = count_above_best_threshold(weights, labels) if keep is None else keep
    return gumbel_top_k(weights, ["doc_id", "text_hash"], sample_size, seed), log_weight


def _gumbel_noise(seed: int, *id_columns: Column | str) -> Column:
    return -log(-log(uniform_draw("gumbel", seed, *id_columns)))


def _collect_bucket_counts(documents: DataFrame) -> np.ndarray:
    partial_counts = documents.select("text").mapInArrow(
        _count_buckets, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            counts += np.bincount(
                _hash_ngrams(batch["text"][rows])[1], minlength=len(counts)
            )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _mean_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    text_indices, buckets = _hash_ngrams(texts)
    n_ngrams = np.bincount(text_indices, minlength=len(texts))
    mean = np.bincount(text_indices, log_ratios[buckets], len(texts)) / (
        n_ngrams + SMOOTHING_NGRAMS
    )
    return pa.array(np.where(n_ngrams > 0, mean, -np.inf))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram and bigram of words and punctuation.

    Any token that repeats the previous one maps to a shared sentinel, making repetition a feature.
    """
    tokens = split(*texts_to_bytes(texts), WORD_PUNCTUATION_CLASSES)
    text_indices = offsets_to_parent_indices(tokens.offsets)
    unigrams = tokens.hashes()
    is_same_text = text_indices[1:] == text_indices[:-1]
    unigrams[1:][is_same_text & (tokens.ids[1:] == tokens.ids[:-1])] = GOLDEN_RATIO
    bigrams = (unigrams[:-1] * GOLDEN_RATIO + unigrams[1:])[is_same_text]
    buckets = np.concatenate([unigrams, bigrams]) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate([text_indices, text_indices[1:][is_same_text]]), buckets.view(
        np.int64
    )
