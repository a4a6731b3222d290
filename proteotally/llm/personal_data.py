"""PII detection and redaction using candidate generators and gradient-boosted trees.

Matches of four rule-based formats are always reported. In addition, high-recall generators propose
overlapping candidate spans, the trees score each by its format and context, and calibrated
thresholds decide which are redacted. Inference is a map over the texts and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    count_if,
    lit,
    pmod,
    rand,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from proteotally.llm.batches import (
    list_offsets,
    sizes_to_offsets,
    offsets_to_parent_indices,
    make_text_udf,
)
from proteotally.llm.models import (
    BoostedTrees,
    fit_boosted_trees,
    fit_logistic_curve,
    sigmoid,
)
from proteotally.llm.span_candidates import (
    RULE_BASED_FINDER,
    RULE_BASED_KINDS,
    CANDIDATE_FINDERS,
    MODEL_SCORED_KINDS,
    PREFILTER_PATTERN,
    SpanFinder,
    Span,
    find_candidate_spans,
    span_features,
)
from proteotally.llm.span_examples import SPAN_TYPE
from proteotally.workspace import release_materialized, materialize

PII_KINDS = RULE_BASED_KINDS + MODEL_SCORED_KINDS
DETECTED_SPANS_TYPE = pa.list_(pa.struct([*SPAN_TYPE, ("probability", pa.float64())]))
SCORING_BATCH_SIZE = 8192
MIN_THRESHOLD = 0.5


class SpanModel(NamedTuple):
    """Boosted trees with Platt scaling coefficients and a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, features: list[bytes]) -> np.ndarray:
        intercept, slope = self.calibration
        return sigmoid(
            intercept + slope * self.trees.margins(_to_feature_matrix(features))
        )


def fit_span_model(
    annotated: DataFrame, *, precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Train on ``text`` and its ground-truth ``spans`` (``kind, start, end``; null means no spans).

    The trees are fitted on up to ``max_candidates`` candidates from two thirds of the texts. All
    candidates from the held-out third are used to calibrate the scores and select each kind's
    threshold: the lowest value of at least 0.5 at which accepted candidates reach ``precision``.
    """
    texts = annotated.where("text IS NOT NULL").select(
        "text", "spans", (pmod(xxhash64("text"), lit(3)) == 0).alias("held_out")
    )
    candidates = materialize(
        texts.mapInArrow(
            _label, "kind string, features binary, label boolean, held_out boolean"
        ).withColumn("draw", rand(0))
    )
    sample = (
        candidates.where("NOT held_out").orderBy("draw").limit(max_candidates).toArrow()
    )
    if not len(sample):
        raise ValueError("the annotated texts hold no candidate spans to learn from")
    sample = sample.sort_by([("features", "ascending"), ("label", "ascending")])
    trees = fit_boosted_trees(
        _to_feature_matrix(sample["features"].to_pylist()), sample["label"].to_numpy()
    )

    def predict_margins(features: pa.Array) -> pa.Array:
        return pa.array(
            trees.margins(_to_feature_matrix(features.to_pylist())).round(1)
        )

    histogram = (
        candidates.where("held_out")
        .groupBy(
            "kind", arrow_udf(predict_margins, "double")("features").alias("margin")
        )
        .agg(count_if("label").alias("n_true"), count("*").alias("n"))
        .toArrow()
        .sort_by([("margin", "descending"), ("kind", "ascending")])
    )
    release_materialized(candidates)
    kinds, margins, n_positive, n_total = (
        column.to_numpy() for column in histogram.columns
    )
    intercept, slope = fit_logistic_curve(
        margins, n_positive, n_total, prior=(0.0, 1.0)
    )
    probabilities = sigmoid(intercept + slope * margins)
    thresholds = {
        kind: _select_threshold(
            *(column[kinds == kind] for column in (probabilities, n_positive, n_total)),
            precision,
        )
        for kind in MODEL_SCORED_KINDS
    }
    return SpanModel(trees, (intercept, slope), thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans`` with the ``kind, start, end, probability`` of the PII in ``text``.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then in
    ``PII_KINDS`` order. Rule-based spans have probability 1 and may overlap. Overlapping candidates
    are resolved by highest probability, then greatest length, and candidates fully covered by
    rule-based spans are dropped. Null and empty texts have no spans. Rows are processed
    independently and keep their other columns, and empty input returns no rows. Texts are never
    truncated.
    """
    find_spans_udf = make_text_udf(
        lambda: partial(_find_spans_batch, model=model),
        from_arrow_type(DETECTED_SPANS_TYPE),
    )
    return documents.withColumn("spans", find_spans_udf("text"))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder like ``<EMAIL>``.

    Overlapping spans are merged under the first span's placeholder. Texts without PII, including
    nulls, are unchanged.
    """
    redact_udf = make_text_udf(lambda: partial(_redact_batch, model=model), "string")
    return documents.withColumn("text", coalesce(redact_udf("text"), "text"))


def _to_feature_matrix(features: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(features), np.uint8).reshape(len(features), -1)


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_labelled_candidates() -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            true_spans = {
                (span["kind"], span["start"], span["end"])
                for span in row["spans"] or []
            }
            for span in find_candidate_spans(row["text"]):
                yield span.kind, span_features(
                    row["text"], span
                ), span in true_spans, row["held_out"]

    for rows in batched(iter_labelled_candidates(), SCORING_BATCH_SIZE):
        yield pa.record_batch(
            list(zip(*rows)), ["kind", "features", "label", "held_out"]
        )


def _select_threshold(
    probabilities: np.ndarray,
    n_positive: np.ndarray,
    n_total: np.ndarray,
    precision: float,
) -> float:
    """Return the lowest threshold that reaches ``precision``, or 1 if none does.

    The histogram must be sorted by descending probability.
    """
    meets_precision = (n_positive.cumsum() >= precision * n_total.cumsum())[
        probabilities >= MIN_THRESHOLD
    ]
    if meets_precision[-1:].all():
        return MIN_THRESHOLD
    return float(probabilities[np.flatnonzero(meets_precision)].min(initial=1.0))


class Lines:
    """A batch of texts split into lines, tracking each line's row index and start offset."""

    def __init__(self, texts: pa.Array):
        lines_per_text = pc.split_pattern(texts, "\n")
        line_offsets = list_offsets(lines_per_text)
        self._lines = lines_per_text.flatten()
        self._rows = offsets_to_parent_indices(line_offsets)
        starts = sizes_to_offsets(pc.utf8_length(self._lines).to_numpy() + 1)
        self._starts = starts[:-1] - starts[line_offsets[self._rows]]

    def search(self, finder: SpanFinder) -> Iterator[tuple[int, Span]]:
        """Yield ``(row index, span)`` for each span that ``finder`` matches in the texts."""
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(self._lines, finder.sign)
        )
        positions = zip(
            self._rows[matched_indices].tolist(), self._starts[matched_indices].tolist()
        )
        for (row, offset), line in zip(
            positions, self._lines.take(matched_indices).to_pylist()
        ):
            for kind, start, end in finder.spans(line):
                yield row, Span(kind, offset + start, offset + end)


def _iter_detected_spans(
    texts: pa.Array, model: SpanModel
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield ``(row index, text, spans)`` for each text with at least one detected span."""
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    texts = texts.take(row_indices)
    lines = Lines(texts)
    candidate_texts = texts.to_pylist()
    rule_spans = defaultdict(list)
    model_spans = defaultdict(list)
    for row, span in lines.search(RULE_BASED_FINDER):
        rule_spans[row].append(span)
    candidates = (
        candidate for finder in CANDIDATE_FINDERS for candidate in lines.search(finder)
    )
    for batch in batched(candidates, SCORING_BATCH_SIZE):
        probabilities = model.probabilities(
            [span_features(candidate_texts[row], span) for row, span in batch]
        )
        for (row, span), probability in zip(batch, probabilities.tolist()):
            if probability >= model.thresholds[span.kind]:
                model_spans[row].append((probability, span))
    for row in rule_spans.keys() | model_spans.keys():
        yield int(row_indices[row]), candidate_texts[row], _resolve_overlaps(
            len(candidate_texts[row]), rule_spans[row], model_spans[row]
        )


def _resolve_overlaps(
    text_length: int, rule_spans: Iterable[Span], model_spans: list[tuple[float, Span]]
) -> list[tuple]:
    spans = [(*span, 1.0) for span in rule_spans]
    rule_mask, model_mask = np.zeros((2, text_length), bool)
    for _, start, end, _ in spans:
        rule_mask[start:end] = True
    model_spans.sort(
        key=lambda scored: (-scored[0], scored[1].start - scored[1].end, scored[1])
    )
    for probability, (kind, start, end) in model_spans:
        if not (rule_mask[start:end].all() or model_mask[start:end].any()):
            model_mask[start:end] = True
            spans.append((kind, start, end, probability))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _find_spans_batch(texts: pa.Array, model: SpanModel) -> pa.Array:
    spans_by_row = {row: spans for row, _, spans in _iter_detected_spans(texts, model)}
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], DETECTED_SPANS_TYPE
    )


def _redact_batch(texts: pa.Array, model: SpanModel) -> pa.Array:
    """Return the redacted texts, with null for those that need no redaction."""
    redacted = [None] * len(texts)
    for row, text, spans in _iter_detected_spans(texts, model):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        redacted[row] = "".join([*parts, text[cursor:]])
    return pa.array(redacted, pa.string())
