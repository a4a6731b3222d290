"""Test top-score filtering and equal weighting on a worked example and on skewed reads."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from proteotally.functions.scores import is_within_top_x
from proteotally.operators.weighting import (
    exclude_samples,
    sample_abundance,
    sum_sample_weights,
    weigh_hits,
)
from proteotally.queries import samples
from proteotally.queries.study import Study
from proteotally.schemas import SAMPLE
from tests.support import assert_has_records, rows

HITS = [
    ("007", "r1", "A", 50, 100.0),
    ("007", "r1", "B", 50, 90.0),
    ("007", "r1", "C", 50, 89.9),
    ("007", "r2", "A", 50, 21.0),
    ("007", "r2", "C", None, 18.9),
    ("007", "r2", "D", -1, 500.0),
    ("007", "r3", "*", -1, -1.0),
    ("007", "r4", "D", 50, 50.0),
    ("010", "r1", "B", 50, 40.0),
    ("010", "r5", "A", 50, 100.0),
    ("010", "r5", "A", 50, 50.0),
    ("010", "r5", "B", 50, 95.0),
]
FIRST_SAMPLE_ABUNDANCE = [
    ("007", "A", 2, 1.0),
    ("007", "B", 1, 0.5),
    ("007", "C", 1, 0.5),
    ("007", "D", 1, 1.0),
]


@pytest.fixture
def hits(spark):
    schema = (
        "sample_id string, qseqid string, sseqid string, length int, bitscore double"
    )
    return spark.createDataFrame(HITS, schema)


def test_score_threshold_is_applied_per_row(hits):
    expected = [*FIRST_SAMPLE_ABUNDANCE, ("010", "A", 1, 0.5), ("010", "B", 2, 1.5)]
    assert_has_records(sample_abundance(hits), expected)


def test_pair_fanout_counts_all_rows_of_qualifying_pair(hits):
    expected = [*FIRST_SAMPLE_ABUNDANCE, ("010", "A", 2, 2 / 3), ("010", "B", 2, 4 / 3)]
    assert_has_records(
        sum_sample_weights(weigh_hits(hits, SAMPLE, pair_fanout=True)), expected
    )


def test_exclude_samples_matches_ids_exactly(hits):
    assert rows(
        exclude_samples(hits, ["7", None, "010"]).select("sample_id").distinct()
    ) == [("007",)]
    assert exclude_samples(hits, []).count() == len(HITS)


@pytest.mark.parametrize("top_x", [-1, 100.5, float("nan")])
def test_rejects_out_of_range_top_x(hits, top_x):
    with pytest.raises(ValueError, match="between 0 and 100"):
        weigh_hits(hits, SAMPLE, top_x)


@pytest.mark.parametrize("top_x", [0, 50, 90, 92.5, 95, 100])
def test_threshold_matches_integer_arithmetic_at_boundaries(spark, top_x):
    threshold_expr = f"best * {int(top_x * 10)} DIV 1000"
    scaled_scores_df = (
        spark.range(1, 50_000)
        .toDF("best")
        .selectExpr(
            "*", f"explode(sequence({threshold_expr} - 1, {threshold_expr} + 1)) AS own"
        )
    )
    scores_df = scaled_scores_df.selectExpr(
        "*", "own / 10 AS bitscore", "best / 10 AS top_score"
    )
    exact_predicate = expr(f"own * 1000 >= best * {int(top_x * 10)}")
    assert scores_df.filter(is_within_top_x(top_x) != exact_predicate).count() == 0


def test_abundance_plan_has_two_shuffles_one_sort_and_column_pruning(
    spark, small_study, capsys
):
    Study(spark, small_study).sample_abundance().explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 1)
    assert "Python" not in plan and "pident" not in plan


def test_hits_of_skewed_read_are_distributed_across_partitions(spark):
    hits_df = spark.range(0, 900_000, numPartitions=8).selectExpr(
        "'s' AS sample_id",
        "IF(id % 3 = 0, 'huge', string(id DIV 4)) AS qseqid",
        "string(id % 1000) AS sseqid",
        "50D AS bitscore",
    )
    weighted_df = weigh_hits(hits_df, SAMPLE).withColumn("task", spark_partition_id())
    partition_weights = (
        weighted_df.filter("qseqid = 'huge'")
        .groupBy("task")
        .sum("proportion")
        .collect()
    )
    assert sum(weight for _, weight in partition_weights) == pytest.approx(1)
    assert max(weight for _, weight in partition_weights) < 0.2
