"""Test that skewed joins return correct results and distribute hot keys across tasks."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from proteotally.operators import skew
from tests.support import assert_same_table


def test_fan_out_join_splits_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_JOIN_ROWS", 500)
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 != 1 THEN string(id % 200) END AS key"
    left_df = spark.range(900).selectExpr(key_expr, "id AS a")
    right_df = spark.range(300).selectExpr(key_expr, "id % 7 AS b")

    joined_df = skew.fan_out_join(left_df, right_df, "key", ["a"])

    assert_same_table(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_fan_out_join_splits_all_hot_keys_when_inline_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_JOIN_ROWS", 2)
    n_keys = skew.MAX_INLINE_GROUPS + 200
    left_df = spark.range(40 * n_keys).selectExpr(f"id % {n_keys} AS key", "id AS a")

    joined_df = skew.fan_out_join(
        left_df, spark.range(n_keys).toDF("key"), "key", ["a"]
    )

    tasks_by_key = (
        joined_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("key")["task"]
    )
    assert (
        list(tasks_by_key.size()) == [40] * n_keys and tasks_by_key.nunique().min() > 1
    )


def test_hot_group_aggregation_scans_input_twice_after_skew_detection(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 50)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def count_rows_below_max(df, add_aggregates):
        return add_aggregates(
            add_aggregates(df, top=F.max("id")).where("id < top"), n=count("*")
        )

    source_df = spark.range(900).selectExpr("IF(id % 3 = 0, -1, id DIV 3) AS key", "id")
    instrumented_df = source_df.mapInArrow(count_scanned_rows, source_df.schema)
    groups = skew.SkewAwareGroups(instrumented_df, ["key"])
    assert groups.hot is not None and rows_scanned.value == 900
    assert (
        sorted(
            row.n
            for row in groups.apply(instrumented_df, count_rows_below_max).collect()
        )
        == [1] * 300 + [299] * 299
    )
    assert rows_scanned.value == 3 * 900


def test_lookup_join_with_hot_and_null_keys_matches_standard_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 50)
    input_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = skew.skew_aware_lookup_join(input_df, lookup_df, ["key"], "left")
    assert_same_table(joined_df, input_df.join(lookup_df, "key", "left"))
