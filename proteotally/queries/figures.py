"""Queries for the matrices, histograms and clusterings used in the comparison figures."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from proteotally.operators import matrices
from proteotally.operators.distributions import (
    estimate_log_density,
    compute_log_histogram,
    count_log_values,
    sample_values,
)
from proteotally.operators.ranking import add_dense_index
from proteotally.plans.figure_data import build_figure_data
from proteotally.plans.isolate_comparison import IsolateComparison
from proteotally.queries.study import Study, resolve_output_dir
from proteotally.schemas import ISOLATE_KEYS, SOURCES
from proteotally.sources.wide_matrix import (
    DEFAULT_MAX_COLUMNS,
    read_wide_matrix,
    write_wide_matrix,
)
from proteotally.workspace import materialize


def abundance_value_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.3,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Return a reproducible random sample of each source's abundance values for plotting."""
    study = Study(spark, data_dir)
    sampled = sample_values(study.isolate_abundance(), fraction, seed)
    return study.save(sampled, output, fraction, seed, by=["type"])


def abundance_log_histogram(
    spark: SparkSession, data_dir: str, bins: int = 200
) -> DataFrame:
    """Compute the log-scale histogram of each source's isolate abundances."""
    abundance = Study(spark, data_dir).isolate_abundance()
    return compute_log_histogram(count_log_values(abundance, "sum_proportion"), bins)


def abundance_log_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the log-scale density of each source's isolate abundances."""
    return estimate_log_density(
        count_log_values(Study(spark, data_dir).isolate_abundance(), "sum_proportion")
    )


def go_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each source's isolate-by-GO-term matrix for the terms covering most of its abundance."""
    return Study(spark, data_dir).term_matrix()


def _stage_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(go_matrix_cells(spark, data_dir))


def go_matrix_wide_export(
    spark: SparkSession,
    data_dir: str,
    max_columns: int = DEFAULT_MAX_COLUMNS,
    output: str | None = None,
) -> DataFrame:
    """Write each source's matrix in wide format (one column per term) and read all cells back."""
    cells, output = _stage_matrix_cells(spark, data_dir), resolve_output_dir(
        spark, output
    )

    def write_and_read_back(source: str) -> DataFrame:
        path = f"{output}/{source}"
        write_wide_matrix(cells.filter(col("type") == source), path, "go", max_columns)
        return read_wide_matrix(spark, path, "go").withColumn("type", lit(source))

    stored_cells = reduce(DataFrame.union, map(write_and_read_back, SOURCES))
    row_numbers = add_dense_index(stored_cells, ["type"], "isolate", "row_no")
    return stored_cells.join(row_numbers, list(ISOLATE_KEYS)).selectExpr(
        *ISOLATE_KEYS, "go", "int(row_no) AS row_no", "column_no", "cell_value"
    )


def family_matrix_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each source's isolate-by-family matrix without applying a coverage cutoff."""
    study = Study(spark, data_dir)
    cells = matrices.build_family_matrix(study.isolate_abundance(), study.mapping())
    return study.save(cells, output, by=["type"])


def missing_go_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assembled matrix's GO terms, flagging those missing from the reads matrix."""
    return matrices.flag_missing_terms(_stage_matrix_cells(spark, data_dir))


def threshold_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both thresholded matrices to the assembled matrix's axes for side-by-side heatmaps."""
    return matrices.build_threshold_heatmap(_stage_matrix_cells(spark, data_dir))


def matrix_cell_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-scale histogram of each GO matrix's cells with an automatic bin count."""
    return compute_log_histogram(
        count_log_values(go_matrix_cells(spark, data_dir), "cell_value")
    )


def matrix_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the log-scale density of each GO matrix's cell values."""
    return estimate_log_density(
        count_log_values(go_matrix_cells(spark, data_dir), "cell_value")
    )


def matrix_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise isolate and term distances on the thresholded assembled matrix."""
    return matrices.compute_axis_distances(_stage_matrix_cells(spark, data_dir))


def matrix_dendrograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchically cluster the assembled matrix's isolates and terms and return the merge steps."""
    return matrices.cluster_axes(_stage_matrix_cells(spark, data_dir)).merges()


def clustered_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sources' matrices, ordered by the clustering of the assembled matrix."""
    return matrices.build_clustered_heatmap(_stage_matrix_cells(spark, data_dir))


def figure_data_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the comparison's distributions and matrices, then all figure data derived from them."""
    study = Study(spark, data_dir)
    output = resolve_output_dir(spark, output)
    IsolateComparison(spark, output).summarize(
        materialize(study.isolate_abundance()), study.mapping()
    )
    return build_figure_data(spark, output)
