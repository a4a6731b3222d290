"""Test fuzzy matching against edit distances, and scoring on held-out and hand-written texts.

The insults here, including the misspelled ones, are synthetic test data.
"""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proteotally.llm import queries
from proteotally.llm.context_cues import PRIOR_CUE_WEIGHTS
from proteotally.llm.fuzzy_lexicon import NO_MATCH, FuzzyLexicon, max_edit_distance
from proteotally.llm.toxicity import (
    ToxicityScorer,
    find_terms,
    learn_lexicon,
    score_toxicity,
)
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_words,
    read_table_as_dict,
    table,
)
from tests.support import rows

WORDS = st.lists(
    st.sampled_from(["ab", "aab", "é", "ba", "c", "cb"]), min_size=1, max_size=6
)
WORDS_WITHOUT_ELONGATION = WORDS.map("".join).filter(
    lambda word: all(3 * char not in word for char in word)
)


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.tuples(WORDS_WITHOUT_ELONGATION, st.booleans()), max_size=5),
    st.lists(WORDS_WITHOUT_ELONGATION),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(entries, words):
    terms = [term + "*" * is_stem for term, is_stem in entries]
    words += [term[1:] for term, _ in entries] + [term + "x" for term, _ in entries]

    def find_nearest_term(word: str) -> int:
        candidates = [(99, NO_MATCH)]
        for term_index, (term, is_stem) in enumerate(entries):
            prefix_lengths = range(len(word) + 1) if is_stem else [len(word)]
            distance = min(
                brute_force.edit_distance(word[:length], term)
                for length in prefix_lengths
            )
            candidates += [(distance, term_index)] * (
                distance <= max_edit_distance(term)
            )
        return min(candidates)[1]

    actual = FuzzyLexicon(terms).match(pa.array(words, pa.string()))
    assert actual.tolist() == [*map(find_nearest_term, words)]


def test_held_out_accuracy_without_label_leakage(spark, medium_study, tmp_path):
    toxic = read_table_as_dict(medium_study, "labels", "doc_id", "toxic")
    held_out = {doc_id for doc_id in toxic if zlib.crc32(str(doc_id).encode()) % 5 == 0}
    scores = rows(queries.toxicity_scores(spark, medium_study))
    predictions = [
        (toxic[row[0]], row[3]) for row in scores if row[1] and row[0] in toxic
    ]
    assert len(predictions) == len(held_out)
    assert sum(label == predicted for label, predicted in predictions) >= 0.93 * len(
        predictions
    )

    flipped = [label ^ (doc_id in held_out) for doc_id, label in toxic.items()]
    pq.write_table(
        pa.table({"doc_id": list(toxic), "toxic": flipped}), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_study}/documents.parquet")
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == scores


def test_held_out_recall_and_precision(spark, medium_study):
    data_dir = str(Path(medium_study).with_name("sf0.1"))
    toxic = read_table_as_dict(data_dir, "labels", "doc_id", "toxic")
    scores = rows(
        queries.toxicity_scores(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    confusion = Counter((toxic.get(doc_id), predicted) for doc_id, predicted in scores)
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) > 50
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])


def test_scores_match_reference_implementation(spark):
    rng = random.Random(5)
    terms = ["nitwit", "oaf"]
    weights = [0.5, 0.9, 0.1, 0.7]
    vocabulary = [
        "nitwit",
        "nitwot",
        "oaf",
        "loaf",
        "you",
        "said",
        "i",
        "fine",
        "day",
        "a",
        "b",
    ]
    texts = [rng.choices(vocabulary, k=rng.randrange(25)) for _ in range(100)]

    def score(words: list[str], is_quoted: bool) -> float:
        total = 0.0
        for position, word in enumerate(words):
            context = {
                *words[max(position - 5, 0) : position],
                *words[position + 1 : position + 6],
            }
            log_odds = (
                sum(PRIOR_CUE_WEIGHTS.get(cue, 0) for cue in context) - 4 * is_quoted
            )
            for term_index, term in enumerate(terms):
                if brute_force.edit_distance(word, term) <= max_edit_distance(term):
                    total += (
                        weights[2 * term_index + (word == term)]
                        * 2
                        / (1 + math.exp(-log_odds))
                    )
        return 1 / (1 + math.exp(3 - 6 * math.log1p(total)))

    documents = [(n, "> " * (n % 2) + " ".join(words)) for n, words in enumerate(texts)]
    matched = find_terms(table(spark, DOCUMENTS_SCHEMA, documents), terms)
    actual = dict(rows(matched.select("doc_id", ToxicityScorer(weights).score())))
    assert actual == pytest.approx(
        {n: score(words, n % 2) for n, words in enumerate(texts)}
    )


def test_training_learns_new_cue_and_overrides_prior_cue_weight(spark):
    rng = random.Random(6)
    phrases = [
        ("nitwit", 1),
        ("nitwit", 1),
        ("said nitwit", 1),
        ("entry nitwit", 0),
        ("", 0),
    ]
    documents = [
        (
            n,
            " ".join(
                [*generate_words(rng, 20), phrases[n % 5][0], *generate_words(rng, 20)]
            ),
        )
        for n in range(510)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(n, None, phrases[n % 5][1]) for n in range(10, 510)]
    )
    scored = score_toxicity(
        table(spark, DOCUMENTS_SCHEMA, documents), labels, known_terms=["nitwit"]
    )
    predictions = [score >= 0.5 for _, score in rows(scored, "doc_id", "score")[:10]]
    assert predictions == [label for _, label in phrases * 2]


def test_detects_misspellings_and_distinguishes_quotation_from_abuse(spark):
    rng = random.Random(3)
    insults = ["nitwit", "blockhead", "dunderhead"]
    training = [
        (
            n,
            " ".join(
                generate_words(rng, 30)
                + [insults[n % 3]] * (n % 4 == 0)
                + generate_words(rng, 9)
            ),
        )
        for n in range(100, 300)
    ]
    abuse = [
        "What a nitwit.",
        "you n1tw1t",
        "Such a BLOKHED!",
        "duuuuunderhead",
        "a nitw*t, you",
    ]
    abuse.append("fine " * 300_000 + "nitwit")
    harmless = [
        'The sign read "what a nitwit" in red.',
        "He said “you blockhead” and left.",
    ]
    harmless += [
        "> you nitwit\nPlease stay polite.",
        "The word nitwit is rude.",
        "",
        None,
    ]
    documents = [
        *training,
        *enumerate(abuse + harmless),
        (None, "nitwit"),
        (0, abuse[0]),
    ]
    labels = [(n, None, int(n % 4 == 0)) for n, _ in training] + [
        (1, None, None),
        (None, 1, 1),
    ]

    scored = score_toxicity(
        table(spark, DOCUMENTS_SCHEMA, documents),
        table(spark, LABELS_SCHEMA, labels * 2),
    )

    scores = rows(scored.filter("doc_id IS NULL OR doc_id < 100"), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True] * 8 + [False] * 6
    assert scores[1] == scores[2] and scores[-1][1] == scores[-2][1] > 0


def test_near_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(4)
    clean = [(generate_words(rng, 100), 0) for _ in range(900)]
    toxic = [(generate_words(rng, 100) + ["nitwit"], 1) for _ in range(60)]
    original = generate_words(rng, 600) + ["nitwit"]
    near_duplicates = [
        ([word for word in original if rng.random() > 0.02], 1) for _ in range(250)
    ] * 2
    examples = [
        (" ".join(words), label) for words, label in clean + toxic + near_duplicates
    ]

    lexicon = learn_lexicon(spark.createDataFrame(examples, "text string, label int"))

    assert lexicon == ["nitwit"]


def test_learns_all_terms_of_large_lexicon_from_densely_abusive_texts(spark):
    rng = random.Random(7)
    insults = sorted({"".join(rng.choices("cdhjlmqstvx", k=12)) for _ in range(2_500)})
    toxic = [(" ".join(rng.sample(insults, 400)), 1) for _ in range(250)]
    near_misses = [insult[:7] for insult in insults]
    clean = [(" ".join(rng.sample(near_misses, 400)), 0) for _ in range(500)]

    lexicon = learn_lexicon(
        spark.createDataFrame(toxic + clean, "text string, label int")
    )

    assert sorted(lexicon) == insults


def test_known_terms_work_without_labels_and_empty_input_returns_no_rows(spark):
    no_labels = table(spark, LABELS_SCHEMA, [])
    abuse = [
        "You utter nincompoops",
        "I said you are a nitwit",
        "It's a nitwit's idea, lads' too",
    ]
    harmless = [
        "A kind remark",
        "The sign read 'what a nitwit' in red.",
        "‘Don’t be a nitwit’",
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, enumerate(abuse + harmless))
    scored = score_toxicity(documents, no_labels, known_terms=["Nincompoop*", "nitwit"])
    assert [score > 0.5 for _, score in rows(scored, "doc_id", "score")] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    assert rows(score_toxicity(table(spark, DOCUMENTS_SCHEMA, []), no_labels)) == []
