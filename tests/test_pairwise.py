"""Test that blocked overlaps and distances match brute-force results regardless of tiling."""

import math
import random
from itertools import combinations

import pytest

from proteotally.operators import pairwise
from proteotally.sources.tables import create_local_df
from tests.support import assert_has_records


@pytest.fixture(params=["one tile", "many tiles"], autouse=True)
def tiling(request, monkeypatch):
    if request.param == "many tiles":
        monkeypatch.setattr(pairwise, "BLOCK_NAMES", 4)
        monkeypatch.setattr(pairwise, "MAX_TASK_ENTRIES", 30)


@pytest.fixture
def vectors():
    rng = random.Random(3)
    random_vectors = {
        f"v{n}": {
            f"f{k}": rng.random() for k in rng.sample(range(30), rng.randint(1, 12))
        }
        for n in range(20)
    }
    large_norm_vector = {"f1": 1e9 + 0.1, "f2": 3e8 + 0.7}
    return random_vectors | {
        "copy": large_norm_vector,
        "Copy": large_norm_vector,
        "zero": {"own": 0.0},
    }


@pytest.fixture
def entries(spark, vectors):
    records = [
        (name, *entry) for name, vector in vectors.items() for entry in vector.items()
    ]
    return create_local_df(
        spark, records, {"name": "string", "feature": "string", "value": "double"}
    )


def test_overlaps_match_brute_force(entries, vectors):
    expected = [
        (
            a,
            b,
            len(shared_features),
            sum(min(vectors[a][key], vectors[b][key]) for key in shared_features),
        )
        for a, b in combinations(sorted(vectors), 2)
        if (shared_features := vectors[a].keys() & vectors[b].keys())
    ]
    assert_has_records(pairwise.compute_overlaps(entries), expected)


def test_distances_match_brute_force(entries, vectors):
    features = sorted(set().union(*vectors.values()))
    dense = {
        name: [vector.get(key, 0.0) for key in features]
        for name, vector in vectors.items()
    }
    expected = [
        (a, b, math.dist(dense[a], dense[b])) for a, b in combinations(sorted(dense), 2)
    ]
    assert_has_records(pairwise.compute_euclidean_distances(entries), expected)
