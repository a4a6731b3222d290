"""Toxicity scoring based on a learned lexicon, fuzzy matching and the context of each match.

1. Learn a lexicon of words and stems that are predictive of toxicity in the labelled documents.
2. Fuzzy-match every word of every text against the lexicon within a small edit distance.
3. Apply learned weights to each match's context window to separate quoting or reporting from abuse.
4. Weight each term by its precision on the labels, separately for exact and misspelled matches,
   and convert each document's total evidence to a probability with a logistic curve.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    exp,
    explode,
    from_json,
    get,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from proteotally.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    make_text_udf,
    iter_text_slices,
)
from proteotally.llm.context_cues import (
    PRIOR_CUE_WEIGHTS,
    QUOTED_CUE,
    context_factor,
    fit_cue_weights,
)
from proteotally.llm.fuzzy_lexicon import SUFFIX_WILDCARD, NO_MATCH, FuzzyLexicon
from proteotally.llm.models import fit_logistic_curve
from proteotally.llm.near_duplicates import shingle_sets
from proteotally.llm.sampling import deduplicate_labels, sample_labelled_documents
from proteotally.llm.tokens import Tokens, split, texts_to_bytes
from proteotally.workspace import materialize, temporary_stages

WORD_BYTE_CLASSES = bytes(
    byte > 127 or chr(byte).isalnum() or chr(byte) in "@$*" for byte in range(256)
)
STEM_LENGTHS = range(3, 8)

# Minimum precision and significance (log-likelihood ratio) for a term to enter the lexicon.
WORD_PRECISION = 0.7
STEM_PRECISION = 0.9
LEAST_SURPRISE = 9.0
# A document adds one to a stem's count per distinct word with that stem, up to this cap.
STEM_VOTES = 3
# Five-word shingles per bottom-k sketch. An example is a duplicate if earlier ones contain most.
DEDUP_SKETCH_SIZE = 32
# A stem replaces the terms it prefixes if its toxic count is at least this multiple of each one's.
MIN_STEM_GAIN = 1.25

WINDOW_WORDS = 5
# Matches single-quoted text, allowing apostrophes inside words.
SINGLE_QUOTED_PATTERN = r"\B['‘]\b((?:[^'’\n]|\b['’]\b)*)['’]\B"

# Priors: term precision, a slight discount for misspellings, and the smoothing pseudo-count. Under
# the prior curve, one match with no context cues is just enough to classify a text as toxic.
PRIOR_PRECISION = 0.95
MISSPELLING_TRUST = 0.95
PRIOR_DOCUMENTS = 1.0
PRIOR_CURVE = (-3.0, 6.0)
# Matches with a lower context factor are ignored when fitting term weights.
INTENT_FACTOR_THRESHOLD = 0.5

MATCHES_TYPE = """array<struct<
    term: int, word: string, position: int, exact: boolean, cues: array<string>>>"""


class ToxicityScorer(NamedTuple):
    """Model parameters: (misspelled, exact) weights per term, cue weights and logistic curve."""

    weights: list[float]
    cues: Mapping[str, float] = PRIOR_CUE_WEIGHTS
    curve: tuple[float, float] = PRIOR_CURVE

    def weighted(self) -> Column:
        """Return the ``weight`` and ``cues`` of each of a row's matches with a positive weight."""
        weights = from_json(lit(str(self.weights)), "array<double>")

        def attach_weight(match: Column) -> Column:
            weight = get(weights, _match_feature_index(match))
            return struct(weight.alias("weight"), match.cues.alias("cues"))

        return F.filter(
            transform("matches", attach_weight), lambda match: match.weight > 0
        )

    def evidence(self) -> Column:
        def add_match(acc: Column, match: Column) -> Column:
            return acc + match.weight * context_factor(match.cues, self.cues)

        return log1p(aggregate(self.weighted(), lit(0.0), add_match))

    def score(self) -> Column:
        """Return the probability that a row produced by :func:`find_terms` is toxic."""
        return 1 / (1 + exp(-(self.curve[0] + self.curve[1] * self.evidence())))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Sequence[str] = (),
    max_examples: int = 25_000,
) -> DataFrame:
    """Train on ``labels.toxic`` and return ``doc_id, score, matches`` for each document row.

    The lexicon combines ``known_terms`` with the terms :func:`learn_lexicon` finds in up to
    ``max_examples`` labelled documents. Cue weights are fitted with the same sample limit; term
    weights and the logistic curve are fitted on all labelled documents.

    A score depends only on the full text and takes time linear in its length. Duplicate texts get
    the same score, and null or empty texts score the same as any text without a match. Null labels
    are ignored, and the prior weights apply if there are no labels. Extra columns are ignored, and
    empty input returns no rows.
    """
    labels = materialize(deduplicate_labels(labels, "toxic"))
    learned_terms = learn_lexicon(
        sample_labelled_documents(documents, labels, max_examples)
    )
    lexicon = list(dict.fromkeys([*map(str.lower, known_terms), *learned_terms]))
    doc_matches = materialize(
        find_terms(documents.select("doc_id", "text"), lexicon).drop("text")
    )
    scorer = fit_scorer(
        materialize(doc_matches.join(labels, "doc_id")), len(lexicon), max_examples
    )
    return doc_matches.select("doc_id", scorer.score().alias("score"), "matches")


def learn_lexicon(examples: DataFrame) -> list[str]:
    """Return the words and stems in ``text`` that predict ``label`` 1, most significant first.

    Duplicate and near-duplicate toxic examples are counted once. Otherwise, a heavily duplicated
    document would make even its ordinary words look toxic.
    """
    with temporary_stages():
        toxic_counts = _term_counts(
            _deduplicate_examples(examples.filter("label = 1")), "toxic"
        )
        return _select_discriminative_terms(
            toxic_counts, _term_counts(examples.filter("label = 0"), "clean")
        )


def find_terms(documents: DataFrame, lexicon: Sequence[str]) -> DataFrame:
    """Add or replace ``matches``, with an entry per exact or fuzzy lexicon match in ``text``.

    Each match holds the term's index in the lower-case ``lexicon``, the matched ``word``, its word
    ``position``, whether the spelling is ``exact``, and ``cues``: the distinct words in its context
    window, plus a quotation mark if the match is quoted.
    """
    match_udf = make_text_udf(
        lambda: partial(_match_terms, lexicon, FuzzyLexicon(lexicon)), MATCHES_TYPE
    )
    return documents.withColumn("matches", match_udf("text"))


def fit_scorer(examples: DataFrame, n_terms: int, max_examples: int) -> ToxicityScorer:
    """Fit term weights and curve on all ``doc_id, matches, label`` rows, and cues on a sample."""
    scorer = _fit_terms(examples, n_terms, PRIOR_CUE_WEIGHTS)
    matched_examples = examples.withColumn("matches", scorer.weighted()).filter(
        "size(matches) > 0"
    )
    sample = (
        matched_examples.orderBy(xxhash64("doc_id", "matches"))
        .limit(max_examples)
        .toArrow()
    )
    cue_weights = fit_cue_weights(sample, scorer.curve)
    return (
        scorer
        if cue_weights == PRIOR_CUE_WEIGHTS
        else _fit_terms(examples, n_terms, cue_weights)
    )


def _match_feature_index(match: Column) -> Column:
    return 2 * match.term + match.exact.cast("int")


def _fit_terms(
    examples: DataFrame, n_terms: int, cue_weights: Mapping[str, float]
) -> ToxicityScorer:
    intentional_matches = F.filter(
        "matches",
        lambda match: context_factor(match.cues, cue_weights)
        >= INTENT_FACTOR_THRESHOLD,
    )
    feature_indices = array_distinct(
        transform(intentional_matches, _match_feature_index)
    )
    feature_labels = examples.select(
        explode(feature_indices).alias("spelling"), "label"
    )
    n_toxic, n_total = np.zeros((2, n_terms, 2))
    for feature_idx, toxic_count, total_count in _collect_label_counts(
        feature_labels, col("spelling")
    ):
        n_toxic.flat[feature_idx], n_total.flat[feature_idx] = toxic_count, total_count
    n_total += PRIOR_DOCUMENTS
    exact_precision = (n_toxic[:, 1] + PRIOR_DOCUMENTS * PRIOR_PRECISION) / n_total[
        :, 1
    ]
    fuzzy_precision = (
        n_toxic[:, 0] + PRIOR_DOCUMENTS * MISSPELLING_TRUST * exact_precision
    ) / n_total[:, 0]
    weights = np.maximum(2 * np.column_stack([fuzzy_precision, exact_precision]) - 1, 0)
    scorer = ToxicityScorer(weights.ravel().tolist(), cue_weights)
    bins = np.array(
        _collect_label_counts(examples, F.round(scorer.evidence(), 2)), float
    ).reshape(-1, 3)
    return scorer._replace(curve=fit_logistic_curve(*bins.T, prior=PRIOR_CURVE))


def _collect_label_counts(examples: DataFrame, key: Column) -> list[tuple]:
    keyed_labels = examples.select(key.alias("key"), "label")
    return sorted(
        keyed_labels.groupBy("key").agg(F.sum("label"), F.count("*")).collect()
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the texts that are the first occurrence of at least half of their bottom-k hashes."""
    sketch = make_text_udf(lambda: _bottom_k_shingles, "array<bigint>")("text").alias(
        "sketch"
    )
    row_key = struct(xxhash64("text"), monotonically_increasing_id()).alias("row")
    sketches = materialize(examples.select("text", sketch, row_key))
    shingle_hashes = sketches.select("row", explode("sketch").alias("value"))
    first_occurrences = shingle_hashes.groupBy("value").agg(F.min("row").alias("row"))
    return sketches.join(
        materialize(first_occurrences.groupBy("row").count()), "row"
    ).filter("2 * count >= size(sketch)")


def _bottom_k_shingles(texts: pa.Array) -> pa.ListArray:
    hashes, offsets = shingle_sets(texts, 5)
    sizes = np.minimum(np.diff(offsets), DEDUP_SKETCH_SIZE)
    return to_list_array(
        hashes[concat_ranges(offsets[:-1], sizes)], sizes_to_offsets(sizes)
    )


def _term_counts(examples: DataFrame, count_col: str) -> DataFrame:
    partial_counts = examples.select("text").mapInArrow(
        _count_terms, "term string, n bigint"
    )
    return materialize(partial_counts.groupBy("term").agg(F.sum("n").alias(count_col)))


def _select_discriminative_terms(
    toxic_counts: DataFrame, clean_counts: DataFrame
) -> list[str]:
    n_toxic, n_clean = (
        counts.groupBy().sum().first()[0] for counts in (toxic_counts, clean_counts)
    )
    if not (n_toxic and n_clean):
        return []
    toxic = col("toxic")
    clean = col("clean")
    base_rate = n_toxic / (n_toxic + n_clean)
    precision = toxic / (toxic + coalesce(clean, lit(0)))
    log_likelihood_ratio = toxic * log(precision / base_rate) + coalesce(
        clean * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    min_precision = when(
        col("term").endswith(SUFFIX_WILDCARD), STEM_PRECISION
    ).otherwise(WORD_PRECISION)
    ranked_terms = (
        toxic_counts.filter(-toxic * log(lit(base_rate)) >= LEAST_SURPRISE)
        .join(clean_counts, "term", "left")
        .filter(
            (precision >= min_precision)
            & (precision > base_rate)
            & (log_likelihood_ratio >= LEAST_SURPRISE)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
    )
    return _drop_redundant_terms(dict(ranked_terms.select("term", "toxic").collect()))


def _drop_redundant_terms(toxic_counts: dict[str, int]) -> list[str]:
    """Drop stems whose gain is below ``MIN_STEM_GAIN``, then terms covered by a remaining stem."""
    stems_by_term = {
        term: {term[:length] + SUFFIX_WILDCARD for length in STEM_LENGTHS} - {term}
        for term in toxic_counts
    }
    stems = {term for term in toxic_counts if term.endswith(SUFFIX_WILDCARD)}
    for term, count in toxic_counts.items():
        stems -= {
            stem
            for stem in stems & stems_by_term[term]
            if toxic_counts[stem] < MIN_STEM_GAIN * count
        }
    candidates = [
        term
        for term in toxic_counts
        if term in stems or not term.endswith(SUFFIX_WILDCARD)
    ]
    return [term for term in candidates if not stems & stems_by_term[term]]


def _words(texts: pa.Array) -> tuple[Tokens, pa.Array, bytes, np.ndarray]:
    """Return word tokens, the lower-case vocabulary, and the normalized bytes and text offsets."""
    normalized = pc.replace_substring_regex(texts, "[“”„«»]", '"')
    normalized = pc.replace_substring_regex(normalized, SINGLE_QUOTED_PATTERN, r'"\1"')
    data, text_offsets = texts_to_bytes(
        pc.replace_substring_regex(normalized, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    tokens = split(data, text_offsets, WORD_BYTE_CLASSES)
    vocabulary = pc.utf8_trim(pc.utf8_lower(tokens.vocabulary.cast(pa.string())), "*")
    return tokens, vocabulary, data, text_offsets


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"])
    ):
        tokens, vocabulary, _, _ = _words(texts)
        words = vocabulary.dictionary_encode()
        word_keys = words.indices.to_numpy().astype(np.int64)[tokens.ids] * len(texts)
        word_ids, text_ids = np.divmod(
            pc.unique(word_keys + offsets_to_parent_indices(tokens.offsets)).to_numpy(),
            len(texts),
        )
        words = words.dictionary
        lengths = pc.if_else(
            pc.utf8_is_alpha(words), pc.utf8_length(words), 0
        ).to_numpy()
        stems = [
            (pc.utf8_slice_codeunits(words, 0, n), n, SUFFIX_WILDCARD)
            for n in STEM_LENGTHS
        ]
        for forms, min_length, suffix in [(words, 1, ""), *stems]:
            encoded = forms.dictionary_encode()
            is_eligible = lengths[word_ids] >= min_length
            pair_keys = (
                encoded.indices.to_numpy().astype(np.int64)[word_ids] * len(texts)
                + text_ids
            )
            pair_keys, pair_counts = np.unique(
                pair_keys[is_eligible], return_counts=True
            )
            counts = np.bincount(
                pair_keys // len(texts), np.minimum(pair_counts, STEM_VOTES)
            )
            term_ids = np.flatnonzero(counts)
            terms = pc.binary_join_element_wise(
                encoded.dictionary.take(term_ids), suffix, ""
            )
            yield pa.record_batch(
                {"term": terms, "n": counts[term_ids].astype(np.int64)}
            )


def _match_terms(
    terms: Sequence[str], lexicon: FuzzyLexicon, texts: pa.Array
) -> pa.ListArray:
    tokens, vocabulary, data, text_offsets = _words(texts)
    is_number = pc.utf8_is_digit(vocabulary).to_numpy(zero_copy_only=False)
    term_id_by_word = np.where(is_number, NO_MATCH, lexicon.match(vocabulary))
    hits = np.flatnonzero((term_id_by_word != NO_MATCH)[tokens.ids])
    text_ids = tokens.offsets.searchsorted(hits, "right") - 1
    text_start = tokens.offsets[text_ids]
    text_end = tokens.offsets[text_ids + 1]

    window = hits[:, None] + np.r_[-WINDOW_WORDS:0, 1 : WINDOW_WORDS + 1]
    in_bounds = (text_start[:, None] <= window) & (window < text_end[:, None])
    quote_cue_ids = np.where(
        _is_quoted(data, text_offsets, tokens.starts[hits]), len(vocabulary), -1
    )
    cue_ids = np.sort(
        np.c_[
            np.where(in_bounds, tokens.ids.take(window, mode="clip"), -1), quote_cue_ids
        ]
    )
    is_distinct = np.diff(cue_ids, prepend=-1) > 0
    cue_words = pa.concat_arrays([vocabulary, pa.array([QUOTED_CUE])]).take(
        cue_ids[is_distinct]
    )
    words = vocabulary.take(tokens.ids[hits])
    term_ids = term_id_by_word[tokens.ids[hits]]
    is_exact = map(
        _is_exact_match, words.to_pylist(), (terms[term_id] for term_id in term_ids)
    )
    fields = {
        "term": pa.array(term_ids, pa.int32()),
        "word": words,
        "position": pa.array(hits - text_start, pa.int32()),
        "exact": pa.array(is_exact, pa.bool_()),
        "cues": to_list_array(cue_words, sizes_to_offsets(is_distinct.sum(axis=1))),
    }
    matches = pa.StructArray.from_arrays(fields.values(), list(fields))
    return to_list_array(matches, hits.searchsorted(tokens.offsets))


def _is_quoted(
    data: bytes, text_offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag byte positions enclosed in quotes within their line, or on a line starting with ">"."""
    content = np.frombuffer(data, np.uint8)
    line_starts = np.union1d(text_offsets, np.flatnonzero(content == ord("\n")) + 1)
    line_ids = line_starts.searchsorted(positions, "right") - 1
    quote_positions = np.flatnonzero(content == ord('"'))
    quotes_to_start, quotes_to_pos, quotes_to_end = quote_positions.searchsorted(
        [line_starts[line_ids], positions, line_starts[line_ids + 1]]
    )
    is_enclosed = ((quotes_to_pos - quotes_to_start) % 2 == 1) & (
        quotes_to_pos < quotes_to_end
    )
    return is_enclosed | (content[line_starts[line_ids]] == ord(">"))


def _is_exact_match(word: str, term: str) -> bool:
    return (
        word.startswith(term[:-1]) if term.endswith(SUFFIX_WILDCARD) else word == term
    )
