"""Skew-aware window aggregations and joins.

Each operation first runs a cheap probe for hot keys and uses the standard plan if there are none.
Every plan gives exact results, so the probe only affects performance.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from proteotally.session import get_parallelism
from proteotally.workspace import materialize

HOT_GROUP_ROWS = 100_000
PROBE_SAMPLES_PER_GROUP = 50
HOT_JOIN_ROWS = 500_000

# Target rows per task for sorting and aggregation. Compressed size understates their memory use.
ROWS_PER_TASK = 400_000

# Up to this many hot groups are inlined in the query plan. Longer lists are materialized.
MAX_INLINE_GROUPS = 1_000

# attach(df, name=aggregate, ...) returns df with the per-group aggregates added as columns.
AttachFn = Callable[..., DataFrame]
GroupTransform = Callable[[DataFrame, AttachFn], DataFrame]


def get_probe_fraction() -> float:
    """Return the sampling fraction needed to detect every hot group."""
    return min(1.0, PROBE_SAMPLES_PER_GROUP / HOT_GROUP_ROWS)


def _collect_large_groups(groups: DataFrame, size: str, min_size: float) -> pa.Table:
    """Collect the largest groups whose ``size`` column is at least ``min_size``.

    The limit allows two extra rows: one for a grand total, and one to detect that there are more
    than ``MAX_INLINE_GROUPS`` groups.
    """
    large_groups = groups.filter(col(size) >= min_size)
    return large_groups.orderBy(desc(size)).limit(MAX_INLINE_GROUPS + 2).toArrow()


def _find_oversized_groups(
    groups: DataFrame, size: str, min_size: float, top_groups: pa.Table | None = None
) -> DataFrame | None:
    """Return a snapshot of all groups of at least ``min_size``, or None if there are none."""
    top_groups = (
        _collect_large_groups(groups, size, min_size)
        if top_groups is None
        else top_groups
    )
    if len(top_groups) > MAX_INLINE_GROUPS:
        return materialize(groups.filter(col(size) >= min_size))
    return (
        broadcast(groups.sparkSession.createDataFrame(top_groups))
        if len(top_groups)
        else None
    )


class SkewAwareGroups:
    """Adds per-group aggregates to the rows of ``df``, grouped by ``keys``, while handling skew.

    A window needs only one shuffle but processes each group in a single task. Rows of hot groups
    are therefore split off and materialized once, aggregated map-side, and joined with the result.
    The probe also sets the shuffle partition count, so task size does not grow with the table.

    Pass ``group_sizes`` to skip the probe. It must contain the ``count`` of every large group,
    with the ``xxhash64`` of its keys as ``_group``.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], group_sizes: DataFrame | None = None
    ):
        self.keys = list(keys)
        self._group = struct(*keys)
        self._label, self._n_tasks = xxhash64(*keys), 0
        if group_sizes is not None:
            self.hot = _find_oversized_groups(
                group_sizes.select("_group", "count"), "count", HOT_GROUP_ROWS
            )
            return
        self._label = self._group
        fraction = get_probe_fraction()
        sampled_keys = df.select(*keys).sample(fraction=fraction, seed=0)
        group_sizes = (
            sampled_keys.groupingSets([self.keys, []], *keys)
            .agg(count("*").alias("count"), (grouping_id() > 0).alias("is_total"))
            .select(self._group.alias("_group"), "count", "is_total")
        )
        min_size = fraction * HOT_GROUP_ROWS
        # No group is larger than the grand total, so the first count is the sampled row count.
        if len(top_groups := _collect_large_groups(group_sizes, "count", min_size)):
            self._n_tasks = math.ceil(
                top_groups["count"][0].as_py() / fraction / ROWS_PER_TASK
            )
        top_groups = top_groups.filter(pc.invert(top_groups["is_total"]))
        self.hot = _find_oversized_groups(
            group_sizes.filter("NOT is_total"), "count", min_size, top_groups
        )

    def apply(self, df: DataFrame, transform_fn: GroupTransform) -> DataFrame:
        """Run ``transform_fn(df, attach)``, which must process each group independently."""
        if self.hot is None:
            return transform_fn(self._spread(df), self._by_window)
        regular_df, hot_df = self.split(df)
        regular_result = transform_fn(self._spread(regular_df), self._by_window)
        return regular_result.unionByName(
            transform_fn(materialize(hot_df), self._by_join)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str,
        join_hint: str | None = None,
    ) -> DataFrame:
        """Inner- or left-join ``lookup_df``, which must have a bounded number of rows per key.

        Rows of hot groups are joined only with their few matching lookup rows, so they need no
        shuffle. ``join_hint`` applies to the join of the remaining rows.
        """

        def join_regular(left: DataFrame, right: DataFrame) -> DataFrame:
            return left.join(
                right.hint(join_hint) if join_hint else right, self.keys, how
            )

        if self.hot is None:
            return join_regular(df, lookup_df)
        (regular_df, hot_df), (regular_lookup, hot_lookup) = self.split(df), self.split(
            lookup_df
        )
        return join_regular(regular_df, regular_lookup).union(
            hot_df.join(materialize(hot_lookup), self.keys, how)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows of regular groups and of hot groups. Requires a hot group."""
        is_hot = self._label == col("_group")
        return df.join(self.hot, is_hot, "left_anti"), df.join(
            self.hot, is_hot, "left_semi"
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if self._n_tasks <= min(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        ):
            return df
        return df.repartition(self._n_tasks, *self.keys)

    def _by_window(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def _by_join(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        keyed_df = df.withColumn("_group", self._group)
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return keyed_df.join(
            materialize(keyed_df.groupBy("_group").agg(*agg_exprs)), "_group"
        ).drop("_group")


def apply_per_group(
    df: DataFrame, keys: Sequence[str], transform_fn: GroupTransform
) -> DataFrame:
    """Probe ``df`` for hot keys and run ``transform_fn(df, attach)`` on all groups."""
    return SkewAwareGroups(df, keys).apply(df, transform_fn)


def skew_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Probe ``df`` for hot keys and join it with ``lookup_df``, which must be unique on ``keys``."""
    return SkewAwareGroups(df, keys).join(df, lookup_df, how)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join on ``key``, salting keys that produce many output rows.

    Adaptive query execution sizes tasks by their input, so it cannot detect this skew. For a key
    with a large product of row counts, the left rows are salted by a hash of ``salt_cols`` and
    the right rows are replicated to every salt value.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    key_counts = (
        tagged_keys.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
    )
    salt_counts = key_counts.selectExpr(
        key, f"least(n_left, ceil(n_left * n_right / {HOT_JOIN_ROWS})) AS _parts"
    )
    join_keys = [key]
    if (hot_keys := _find_oversized_groups(salt_counts, "_parts", 2)) is not None:
        n_salts = coalesce("_parts", lit(1))
        left_salt = pmod(xxhash64(*salt_cols), n_salts)
        right_salts = explode(sequence(lit(0), n_salts - 1))
        left = (
            left.join(hot_keys, key, "left")
            .withColumn("_salt", left_salt)
            .drop("_parts")
        )
        right = (
            right.join(hot_keys, key, "left")
            .withColumn("_salt", right_salts)
            .drop("_parts")
        )
        join_keys.append("_salt")
    n_partitions = get_parallelism(left.sparkSession)
    return (
        left.repartition(n_partitions, *join_keys)
        .join(right.repartition(n_partitions, *join_keys), join_keys)
        .drop("_salt")
    )
