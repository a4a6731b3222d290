"""Test isolate mixtures against worked examples and many expectation-maximization iterations."""

import math

import numpy as np
import pytest

from proteotally.operators import mixtures
from tests.support import rows


@pytest.mark.parametrize("block_entries", [mixtures.BLOCK_ENTRIES, 3])
def test_shared_cluster_is_allocated_in_proportion_to_unique_clusters(
    spark, monkeypatch, block_entries
):
    monkeypatch.setattr(mixtures, "BLOCK_ENTRIES", block_entries)
    monkeypatch.setattr(mixtures, "DENSE_CELLS", 4)
    profiles = [("x", "A", 2.0), ("x", "S", 2.0), ("y", "B", 1.0), ("y", "S", 1.0)]
    abundance = [
        ("mixed", "A", 3.0),
        ("mixed", "B", 1.0),
        ("mixed", "S", 4.0),
        ("mixed", "U", 2.0),
    ]
    abundance += [
        ("even", "S", 1.0),
        ("unknown", "U", 1.0),
        ("x", "A", 1.0),
        ("x", "S", 1.0),
    ]

    actual = mixtures.fit_isolate_mixtures(
        spark.createDataFrame(
            abundance, ["sample_id", "sseqid", "sseqid_proportion_sum"]
        ),
        spark.createDataFrame(profiles, ["isolate", "sseqid", "sum_proportion"]),
    )

    log_half = math.log(1 / 2)
    log_likelihood = (3 * math.log(3 / 8) + math.log(1 / 8) + 4 * math.log(1 / 2)) / 8
    expected = [("even", "x", 0.5, 1, log_half), ("even", "y", 0.5, 1, log_half)]
    expected += [
        ("mixed", "x", 0.75, 0.8, log_likelihood),
        ("mixed", "y", 0.25, 0.8, log_likelihood),
    ]
    expected += [("x", "x", 1, 1, log_half), ("x", "y", 0, 1, log_half)]
    assert rows(actual) == [pytest.approx(row, abs=1e-4) for row in expected]
