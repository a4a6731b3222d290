"""Datasets for the comparison figures, small enough to load into any plotting tool."""

from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from proteotally.operators.comparison import find_coverage_ranks
from proteotally.operators.distributions import (
    estimate_log_density,
    compute_log_histogram,
    count_log_values,
)
from proteotally.operators.matrices import (
    build_clustered_heatmap,
    build_threshold_heatmap,
)
from proteotally.plans.derived_data import DerivedDataStore
from proteotally.plans.isolate_comparison import (
    DISTRIBUTION_PARTITIONS,
    MATRIX_PARTITIONS,
    IsolateComparison,
)
from proteotally.sources.store import compute_fingerprint


def build_figure_data(spark: SparkSession, comparison_folder: str) -> DataFrame:
    """Write six datasets under ``comparison_folder/figures`` and return their row counts.

    Reruns write only datasets that are missing or were built from an earlier comparison.
    """
    comparison = IsolateComparison(spark, comparison_folder)
    if not comparison.go_matrices.exists():
        raise FileNotFoundError(f"{comparison_folder} holds no finished comparison")
    distributions = comparison.distributions.read()
    matrix_cells = comparison.go_matrices.read()
    get_log_counts = cache(lambda: count_log_values(matrix_cells, "cell_value"))
    dataset_builders = {
        "curves": lambda: distributions,
        "guides": lambda: find_coverage_ranks(distributions),
        "histograms": lambda: compute_log_histogram(get_log_counts()),
        "densities": lambda: estimate_log_density(get_log_counts()),
        "heatmaps": lambda: build_threshold_heatmap(matrix_cells),
        "clustered_heatmaps": lambda: build_clustered_heatmap(matrix_cells),
    }
    input_files = comparison.distributions.files(
        DISTRIBUTION_PARTITIONS
    ) | comparison.go_matrices.files(MATRIX_PARTITIONS)
    store = DerivedDataStore(
        spark, f"{comparison_folder}/figures", compute_fingerprint(sorted(input_files))
    )
    row_counts = [
        spark.read.parquet(store.ensure(name, compute)).agg(lit(name), count("*"))
        for name, compute in dataset_builders.items()
    ]
    return reduce(DataFrame.union, row_counts).toDF("dataset", "n_rows")
