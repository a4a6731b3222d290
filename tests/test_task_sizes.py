"""Test task, shuffle and broadcast sizes. All hits are synthetic test data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from proteotally.operators import ambiguity, hit_reports, matching, skew, slices
from proteotally.operators.weighting import weigh_hits
from proteotally.queries import isolates_sql
from proteotally.queries.study import Study
from proteotally.schemas import SAMPLE
from tests.support import (
    assert_has_records,
    assert_same_table,
    sum_plan_metric,
    run_sql,
)


@pytest.fixture
def hits(spark):
    return spark.range(6_000).selectExpr(
        "concat('s', id DIV 3000) AS sample_id",
        "concat('r', id DIV 3) AS qseqid",
        "concat('C', id % 50) AS sseqid",
        "double(IF(id % 3 = 0 OR id % 100 = 1, 100, 60)) AS bitscore",
        "50 AS length",
    )


@pytest.mark.parametrize(
    "report",
    [
        hit_reports.threshold_sweep,
        hit_reports.alignment_report,
        hit_reports.summarize_reads,
        hit_reports.fanout_abundance,
        ambiguity.indistinguishable_groups,
    ],
)
def test_reads_are_processed_in_partitions_of_bounded_size(hits, report, monkeypatch):
    expected = report(hits).toArrow()
    partition_sizes = []
    original_by_window = skew.SkewAwareGroups._by_window

    def record_partition_sizes(groups, df, **aggregates):
        if not partition_sizes:
            partition_sizes.extend(
                n for _, n in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_by_window(groups, df, **aggregates)

    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 100)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(skew.SkewAwareGroups, "_by_window", record_partition_sizes)
    assert_same_table(report(hits.coalesce(1)), expected)
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 600


def test_term_matches_fan_out_after_last_shuffle(spark, small_study, monkeypatch):
    study = Study(spark, small_study)
    clusters_df = matching.aggregate_isolate_clusters(study.weighted_isolate_hits())
    inputs = clusters_df, study.sample_abundance(), study.mapping()
    expected = run_sql(small_study, isolates_sql.TERM_MATCHES)
    matches_df = matching.term_matches(*inputs, by_isolate=True)
    assert (
        0
        < sum_plan_metric(matches_df, "Exchange", "shuffleRecordsWritten")
        < len(expected) / 2
    )
    monkeypatch.setattr(matching, "MAX_LISTED", 3)
    assert_same_table(matching.term_matches(*inputs, by_isolate=True), expected)


def test_best_matches_prune_candidates_before_sorting(spark):
    clusters_df = spark.range(5 * 200).selectExpr(
        "'reads' AS type",
        "concat('i', id % 5) AS isolate",
        "concat('C', id DIV 5) AS sseqid",
        "concat('q', id DIV 5) AS qseqid",
    )
    abundance_df = spark.range(4 * 200).selectExpr(
        "concat('s', id % 4) AS sample_id",
        "concat('C', id DIV 4) AS sseqid",
        "double(id DIV 8) AS sseqid_proportion_sum",
    )
    best_matches_df = matching.best_matches(clusters_df, abundance_df)
    pairs = [
        ("reads", f"i{isolate}", f"s{sample}")
        for isolate in range(5)
        for sample in range(4)
    ]
    # Of the 200 clusters that each pair shares, two tie for the highest abundance.
    join_nodes = "SortMergeJoin", "BroadcastHashJoin"
    assert sum(
        sum_plan_metric(best_matches_df, node, "numOutputRows") for node in join_nodes
    ) == 2 * len(pairs)
    assert_has_records(
        best_matches_df, [(*pair, "q198", "C198", 99.0) for pair in pairs]
    )


@pytest.mark.parametrize("hot_rows", [2, skew.HOT_JOIN_ROWS])
def test_best_matches_handle_ties_nulls_and_duplicates(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "HOT_JOIN_ROWS", hot_rows)
    clusters_df = spark.createDataFrame(
        [
            ("reads", "i", "A", "q2"),
            ("reads", "i", "B", "q1"),
            ("reads", "i", "B", "q1"),
            ("reads", "i", None, "q0"),
            ("reads", None, "A", None),
        ],
        "type string, isolate string, sseqid string, qseqid string",
    )
    weights_by_sample = {
        "tie": (2.0000001, 2.0),
        "null": (None, 5.0),
        "nan": (1.0, float("nan")),
        "zero": (0.0, -0.0),
        None: (1.0, 3.0),
    }
    abundance_records = [
        (sample, *entry)
        for sample, weights in weights_by_sample.items()
        for entry in zip("AB", weights)
    ]
    abundance_df = spark.createDataFrame(
        2 * [*abundance_records, ("tie", None, 9.0), ("tie", "Z", 9.0)],
        "sample_id string, sseqid string, sseqid_proportion_sum double",
    )
    expected_null_isolate = [
        ("reads", None, sample, None, "A", weights[0])
        for sample, weights in weights_by_sample.items()
    ]
    expected_named_isolate = [
        ("reads", "i", "tie", "q1", "B", 2.0),
        ("reads", "i", "null", "q2", "A", None),
        ("reads", "i", "nan", "q2", "A", 1.0),
        ("reads", "i", "zero", "q1", "B", 0.0),
        ("reads", "i", None, "q1", "B", 3.0),
    ]
    assert_has_records(
        matching.best_matches(clusters_df, abundance_df),
        expected_null_isolate + expected_named_isolate,
    )
    assert matching.best_matches(clusters_df.limit(0), abundance_df).isEmpty()


def test_reestimation_iterates_only_over_multi_mapped_read_classes(hits, monkeypatch):
    weighted_df = weigh_hits(hits, SAMPLE)
    row_counts = []
    original_apply = skew.SkewAwareGroups.apply
    monkeypatch.setattr(
        skew.SkewAwareGroups,
        "apply",
        lambda *args: row_counts.append(args[1].count()) or original_apply(*args),
    )
    refined_df = ambiguity.reestimate_abundance(weighted_df, iterations=1)
    assert refined_df.agg(F.sum("refined_abundance")).first()[0] == pytest.approx(2_000)
    # Each sample has two equivalence classes of multi-mapped reads, with two clusters each.
    assert set(row_counts) == {2 * 2 * 2}


def test_bloom_filter_is_skipped_when_key_count_is_comparable_to_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(slices, "BloomFilter", None)
    keys_df = spark.range(0, 10_000, 2)
    filtered_df = slices.push_down_in_filter(spark.range(10_000), keys_df, "id")
    assert filtered_df.join(keys_df, "id", "left_semi").count() == 5_000
