"""Property-based tests for invariants that must hold for any input."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from proteotally.operators.weighting import sample_abundance, weigh_hits
from proteotally.schemas import SAMPLE, SHORT_HIT_FIELDS
from proteotally.sources.tables import create_local_df

HIT_STRATEGY = st.tuples(
    *map(st.sampled_from, ("st", "pqr", "ABC")), st.integers(1, 300)
)


@settings(deadline=None, max_examples=15, database=None)
@given(st.lists(HIT_STRATEGY, min_size=5, max_size=40), st.integers(0, 100))
def test_each_read_keeps_near_best_hits_with_weights_summing_to_one(spark, hits, top_x):
    records = [(*hit[:3], hit[3] / 10) for hit in hits]
    hits_df = create_local_df(
        spark, records, {"sample_id": "string", **SHORT_HIT_FIELDS}
    )
    weighted_hits = weigh_hits(hits_df, SAMPLE, top_x).collect()
    for read_key in {hit[:2] for hit in hits}:
        scaled_scores = [hit[3] for hit in hits if hit[:2] == read_key]
        expected_scores = [
            score / 10
            for score in scaled_scores
            if 100 * score >= top_x * max(scaled_scores)
        ]
        read_hits = [
            row for row in weighted_hits if (row.sample_id, row.qseqid) == read_key
        ]
        assert sorted(row.bitscore for row in read_hits) == sorted(expected_scores)
        assert sum(row.proportion for row in read_hits) == pytest.approx(1)
