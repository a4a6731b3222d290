"""Context scoring that estimates whether a matched term is used directly or only quoted or discussed.

Each cue (a nearby word or a quotation marker) adds its weight to the log odds of direct use. The
weights are initialized from the priors below; fitting on labelled documents adjusts them and can
add new cues.
"""

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    from_json,
    lit,
    try_element_at,
)

from proteotally.llm.models import sigmoid

QUOTED_CUE = '"'
# Reported-speech, second-person and first-person cue words in English, German, French and
# Spanish.
REPORTING_WORDS = (
    """said says wrote writes called calling quote quoted quotes reported word term
    slur insult sagte schrieb nannte zitat wort écrit appelé citation mot dijo escribió llamó
    palabra""".split()
)
SECOND_PERSON_WORDS = (
    "you your yourself du dich dir dein deine tu toi vous tú eres usted".split()
)
FIRST_PERSON_WORDS = "i ich je yo".split()
PRIOR_CUE_WEIGHTS = {
    QUOTED_CUE: -4.0,
    **dict.fromkeys(REPORTING_WORDS, -1.5),
    **dict.fromkeys(SECOND_PERSON_WORDS, 2.0),
    **dict.fromkeys(FIRST_PERSON_WORDS, 1.0),
}

# L1 penalty: changing a weight by 1 must gain this much log likelihood, which avoids fitting noise.
REGULARIZATION_STRENGTH = 2.0
FITTING_STEPS, STEP_SIZE = 300, 0.5


def context_factor(cues: Column, weights: Mapping[str, float]) -> Column:
    """Return twice the probability that a match is a direct use, so neutral cues give 1."""
    weight_map = from_json(lit(json.dumps(weights)), "map<string, double>")

    def add_cue_weight(acc: Column, cue: Column) -> Column:
        return acc + coalesce(try_element_at(weight_map, cue), lit(0.0))

    return 2 / (1 + exp(-aggregate(cues, lit(0.0), add_cue_weight)))


def fit_cue_weights(
    examples: pa.Table, calibration: tuple[float, float]
) -> dict[str, float]:
    """Fit cue weights to predict ``label`` from ``matches``, each with a ``weight`` and ``cues``.

    A document's log odds are linear in ``log(1 + sum(weight * factor))``, with the intercept and
    slope given by ``calibration``. Uses proximal gradient descent with an L1 penalty on deviation
    from the prior weights.
    """
    matches = examples["matches"].combine_chunks()
    match_weights, match_cues = matches.flatten().flatten()
    doc_idx, match_idx = (
        pc.list_parent_indices(array).to_numpy() for array in (matches, match_cues)
    )
    encoded_cues = pa.concat_arrays(
        [pa.array(PRIOR_CUE_WEIGHTS), match_cues.flatten()]
    ).dictionary_encode()
    cue_names = encoded_cues.dictionary.to_pylist()
    cue_idx = encoded_cues.indices.to_numpy()[len(PRIOR_CUE_WEIGHTS) :]
    labels = examples["label"].to_numpy()
    match_weights = match_weights.to_numpy()

    prior = np.array([PRIOR_CUE_WEIGHTS.get(name, 0.0) for name in cue_names])
    delta = np.zeros(len(cue_names))
    squared_grad_sum = np.ones(len(cue_names))
    for _ in range(FITTING_STEPS):
        direct_use_prob = sigmoid(
            np.bincount(match_idx, (prior + delta)[cue_idx], len(match_weights))
        )
        doc_scores = np.bincount(
            doc_idx, 2 * direct_use_prob * match_weights, len(labels)
        )
        residuals = (
            sigmoid(calibration[0] + calibration[1] * np.log1p(doc_scores)) - labels
        )
        doc_grad = residuals * calibration[1] / (1 + doc_scores)
        match_grad = (
            doc_grad[doc_idx]
            * 2
            * match_weights
            * direct_use_prob
            * (1 - direct_use_prob)
        )
        gradient = np.bincount(cue_idx, match_grad[match_idx], len(cue_names))
        squared_grad_sum += gradient**2
        step_sizes = STEP_SIZE / np.sqrt(squared_grad_sum)
        updated = delta - step_sizes * gradient
        prev_delta = delta
        delta = np.sign(updated) * np.maximum(
            abs(updated) - step_sizes * REGULARIZATION_STRENGTH, 0
        )
        if abs(delta - prev_delta).max() < 1e-3:
            break
    weights = (prior + delta).round(4).tolist()
    return {name: weight for name, weight in zip(cue_names, weights) if weight}
