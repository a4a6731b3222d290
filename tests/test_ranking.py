"""Test that range-partitioned ranks and running sums match standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from proteotally.operators.ranking import (
    filter_by_coverage,
    add_cumulative_shares,
    add_dense_index,
)
from proteotally.session import session_settings
from tests.support import assert_same_table, rows


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_cumulative_shares_handle_ties_skew_and_null_key(spark):
    weights_df = spark.range(5_000).selectExpr(
        "IF(id % 10 < 8, 'large', string(id % 7)) AS part",
        "nullif(string(id), '42') AS name",
        "IF(id % 3 = 0, 0.5D, id % 11 + 1) AS weight",
    )
    group_window = Window.partitionBy("part")
    ordered_window = group_window.orderBy(desc("weight"), asc_nulls_last("name"))
    expected_df = weights_df.withColumns(
        {
            "rank": row_number().over(ordered_window).cast("bigint") - 1,
            "running_total": F.sum("weight").over(ordered_window),
            "share": F.sum("weight").over(ordered_window)
            / F.sum("weight").over(group_window),
        }
    )
    assert_same_table(
        add_cumulative_shares(weights_df, ["part"], "name", "weight"), expected_df
    )


def test_dense_index_follows_code_point_order_without_gaps(spark):
    names = ["read_10", "read_2", "Read_2", " read_2", "é", "￮", "\U0001f9ec", ""]
    input_df = spark.createDataFrame(
        [(name,) for name in [*names, *names, None]], "name string"
    )
    assert rows(add_dense_index(input_df, [], "name", "n"), "n", "name") == list(
        enumerate(sorted(names))
    )


def test_coverage_filter_excludes_row_that_reaches_threshold(spark):
    weights_df = spark.createDataFrame(
        [("A", 7.0), ("B", 2.0), ("C", 1.0)], "name string, weight double"
    )
    ranked_df = add_cumulative_shares(weights_df, [], "name", "weight")
    actual = [
        rows(filter_by_coverage(ranked_df, "share", threshold), "name")
        for threshold in (0.95, 0.9, 0.7)
    ]
    assert actual == [[("A",), ("B",)], [("A",)], []]
