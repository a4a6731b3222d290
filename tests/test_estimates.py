"""Test that sketch and sampling estimates stay within their stated error bounds."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from proteotally.operators import sketches
from proteotally.operators.distributions import sample_values
from proteotally.queries import figures, samples
from proteotally.queries.study import Study
from tests.support import rows

parametrize_studies = pytest.mark.parametrize(
    "study", ["medium_study", "awkward_study"]
)


def _check_similar_pairs(actual: list[tuple], sets: dict[str, set]) -> None:
    exact = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    estimates = {(a, b): estimate for a, b, estimate in actual}
    similar_pairs = {pair for pair, jaccard in exact.items() if jaccard >= 0.4}
    assert similar_pairs and similar_pairs <= estimates.keys()
    for pair, estimate in estimates.items():
        assert exact[pair] >= 0.3 and estimate == pytest.approx(exact[pair], abs=0.05)


def test_finds_similar_samples_much_larger_than_sketch_size(spark):
    rng = random.Random(2)
    ranges = [
        (f"s{n}", rng.randrange(30_000), rng.randrange(35_000, 110_000))
        for n in range(10)
    ]
    abundance = spark.createDataFrame(
        ranges, "sample_id string, first int, last int"
    ).selectExpr(
        "sample_id",
        "explode(CAST(sequence(first, last - 1) AS array<string>)) AS sseqid",
    )
    sets = {name: set(range(start, stop)) for name, start, stop in ranges}
    _check_similar_pairs(rows(sketches.find_similar_samples(abundance)), sets)


def test_finds_similar_samples_at_scale_with_few_candidate_pairs(spark):
    # Each sample has 70 clusters: 10 common to all samples and 30 shared with one other sample.
    abundance = (
        spark.range(2_000)
        .selectExpr("id", "explode(sequence(0, 69)) AS n")
        .selectExpr(
            "format_string('%04d', id) AS sample_id",
            "concat(n, ':', CASE WHEN n < 10 THEN 0 WHEN n < 40 THEN id DIV 2 ELSE id END) AS sseqid",
        )
    )
    actual = rows(sketches.find_similar_samples(abundance))
    assert set(actual) <= {(f"{n:04}", f"{n + 1:04}", 0.4) for n in range(0, 2_000, 2)}
    assert len(actual) >= 950
    candidates = sketches.find_candidate_pairs(
        sketches.build_sample_sketches(abundance)
    )
    assert candidates.count() < 0.05 * math.comb(2_000, 2)


def test_value_sample_is_an_unbiased_deterministic_subset(spark, medium_study):
    abundance = Study(spark, medium_study).isolate_abundance()
    population = rows(abundance)
    sampled = rows(figures.abundance_value_sample(spark, medium_study))
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(population)
    for n_keys in (1, 2):
        sampled_counts = Counter(row[:n_keys] for row in sampled)
        for group, n in Counter(row[:n_keys] for row in population).items():
            assert abs(sampled_counts[group] - 0.3 * n) <= 2.5 * math.sqrt(n)
    assert rows(sample_values(abundance.repartition(5))) == sampled
    assert rows(sample_values(abundance, seed=1)) != sampled
