"""Scatter plot pairs and sampled values for exploring agreement between a comparison's sources."""

from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from proteotally.operators.comparison import (
    FEATURE_COLUMN_BY_LEVEL,
    complete_pairs,
    marked_pairs,
    pivot_weights_by_source,
)
from proteotally.operators.distributions import sample_values
from proteotally.plans.derived_data import DerivedDataStore
from proteotally.plans.isolate_comparison import IsolateComparison
from proteotally.schemas import SOURCES
from proteotally.sources.store import compute_fingerprint
from proteotally.workspace import materialize


def build_exploration_data(
    spark: SparkSession, comparison_folder: str, fraction: float = 0.3, seed: int = 0
) -> DataFrame:
    """Write six datasets under ``comparison_folder/exploration`` and return a summary of each.

    Per isolate and cluster or term, ``*_pairs`` holds the weights present in both sources, and
    ``*_pairs_with_gaps`` holds all weights, with -1 for a missing source. ``*_values`` samples a
    ``fraction`` of one source's abundances. Each summary row has the row count and per-source sums
    before sampling, and the number of rows written. Reruns write only missing or stale datasets.
    """
    comparison = IsolateComparison(spark, comparison_folder)
    version = compute_fingerprint(comparison.version(), fraction, seed)
    store = DerivedDataStore(spark, f"{comparison_folder}/exploration", version)
    weights_by_level = {
        "cluster": comparison.abundance.read(),
        "go": comparison.go_abundance.read(),
    }

    @cache
    def get_pairs(level: str) -> DataFrame:
        df = weights_by_level[level].withColumns(
            {"level": lit(level), "feature": col(FEATURE_COLUMN_BY_LEVEL[level])}
        )
        return materialize(pivot_weights_by_source(df, ["level", "isolate", "feature"]))

    def build_pairs_dataset(level: str, with_gaps: bool) -> DataFrame:
        name = f"{level}_pairs_with_gaps" if with_gaps else f"{level}_pairs"
        select_pairs = marked_pairs if with_gaps else complete_pairs
        written_df = spark.read.parquet(
            store.ensure(name, lambda: select_pairs(get_pairs(level)))
        )
        return _summarize_dataset(name, written_df, written_df)

    def build_values_dataset(source: str) -> DataFrame:
        name = f"{source}_values"
        values = weights_by_level["cluster"].filter(col("type") == source)
        path = store.ensure(name, partial(sample_values, values, fraction, seed))
        source_columns = {
            column: col("sum_proportion") * int(column == source) for column in SOURCES
        }
        return _summarize_dataset(
            name, values.withColumns(source_columns), spark.read.parquet(path)
        )

    pair_summaries = [
        build_pairs_dataset(level, with_gaps)
        for level in weights_by_level
        for with_gaps in (False, True)
    ]
    return reduce(
        DataFrame.union, [*pair_summaries, *map(build_values_dataset, SOURCES)]
    )


def _summarize_dataset(
    name: str, full_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    sum_exprs = [
        f"coalesce(sum(greatest({source}, 0)), 0) AS {source}_sum" for source in SOURCES
    ]
    summary = full_df.selectExpr(
        f"'{name}' AS dataset", "count(*) AS n_rows", *sum_exprs
    )
    return summary.withColumn("n_written", written_df.agg(count("*")).scalar())
