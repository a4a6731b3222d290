"""Distributed ranks and running totals for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from proteotally.functions.scores import round_share, round_weight
from proteotally.workspace import materialize

DEFAULT_COVERAGE = 0.95


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: Column | str,
) -> DataFrame:
    """Add a 0-based ``rank``, a ``running_total`` and the ``group_total`` within each group.

    Rows are range-partitioned and materialized so that the boundaries cannot change on a retry.
    Each partition is summed independently and offset by the totals of the preceding partitions,
    so a window over a whole group only processes one row per partition. ``order_cols`` must have
    no ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = partitioned.withColumns(
        {
            "rank": row_number().over(partition_window).cast("bigint") - 1,
            "running_total": F.sum(value_col).over(cumulative_window),
        }
    )
    if len(partitioned.inputFiles()) == 1:
        full_partition_window = partition_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return local_totals.withColumn(
            "group_total", F.sum(value_col).over(full_partition_window)
        ).drop("_range")

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            *group_cols,
            "_range",
            coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias(
                "_rows_before"
            ),
            coalesce(F.sum("_sum").over(preceding_window), lit(0)).alias("_sum_before"),
            F.sum("_sum").over(full_group_window).alias("group_total"),
        )
    )
    return local_totals.join(offsets, [*group_cols, "_range"]).selectExpr(
        *df.columns,
        "rank + _rows_before AS rank",
        "running_total + _sum_before AS running_total",
        "group_total",
    )


def add_dense_index(
    df: DataFrame, group_cols: Sequence[str], value_col: str, index_col: str
) -> DataFrame:
    """Assign consecutive 0-based indices to each group's distinct non-null values, ascending."""
    distinct_values = (
        df.select(*group_cols, value_col).filter(f"{value_col} IS NOT NULL").distinct()
    )
    ranked = add_running_totals(distinct_values, group_cols, [value_col], lit(1))
    return ranked.selectExpr(*group_cols, value_col, f"rank AS {index_col}")


def add_cumulative_shares(
    df: DataFrame, group_cols: Sequence[str], tiebreak_col: str, weight_col: str
) -> DataFrame:
    """Add ``rank``, ``running_total`` and cumulative ``share`` per group, by descending weight.

    Ties are broken by ``tiebreak_col``, nulls last. ``share`` includes the current row, so it
    reaches 1 on the last row of each group.
    """
    order_cols = [desc("_settled"), asc_nulls_last(tiebreak_col)]
    rounded = df.withColumn("_settled", round_weight(weight_col))
    return add_running_totals(rounded, group_cols, order_cols, weight_col).selectExpr(
        *df.columns, "rank", "running_total", "running_total / group_total AS share"
    )


def filter_by_coverage(
    ranked: DataFrame, share_col: str, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Keep rows whose cumulative share is below ``coverage``, excluding the row that reaches it."""
    return ranked.filter(round_share(share_col) < coverage)
