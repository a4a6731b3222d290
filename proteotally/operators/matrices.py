"""Sparse isolate-by-feature matrices (one row per nonempty cell) and heatmaps built from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from proteotally.functions.scores import round_weight
from proteotally.operators.comparison import (
    compute_cumulative_distributions,
    compute_feature_weights,
    roll_up,
)
from proteotally.operators.linkage import Dendrograms, average_linkage
from proteotally.operators.pairwise import compute_euclidean_distances
from proteotally.operators.ranking import (
    DEFAULT_COVERAGE,
    filter_by_coverage,
    add_dense_index,
)
from proteotally.schemas import ASSEMBLED, ISOLATE_KEYS, READS
from proteotally.workspace import materialize

AXES = ("isolate", "go")

# Cells at or below these weights are treated as noise.
NOISE_THRESHOLDS = {ASSEMBLED: 1.0, READS: 500.0}


def term_matrix(
    abundance: DataFrame,
    mapping: DataFrame,
    coverage: float = DEFAULT_COVERAGE,
    distributions: DataFrame | None = None,
    term_counts: DataFrame | None = None,
) -> DataFrame:
    """Build each source's isolate-by-term matrix for the top terms below cumulative ``coverage``.

    Pass the cumulative ``distributions`` and the mapping's ``term_counts`` if already computed.
    """
    cells = compute_feature_weights(
        abundance, mapping, ISOLATE_KEYS, ["go"], term_counts
    )
    term_keys = ["level", "type", "feature"]
    if distributions is None:
        cells = materialize(cells)
        totals = cells.groupBy(*term_keys).agg(
            F.sum("sum_proportion").alias("sum_proportion")
        )
        distributions = compute_cumulative_distributions(totals)
    top_terms = filter_by_coverage(distributions, "cumulative_sum_perc", coverage)
    top_term_cells = cells.join(top_terms, term_keys, "left_semi")
    return top_term_cells.selectExpr(
        *ISOLATE_KEYS, "feature AS go", "sum_proportion AS cell_value"
    )


def build_family_matrix(abundance: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build each source's isolate-by-family matrix for all families."""
    cells = roll_up(
        abundance, mapping.filter("uniref50 IS NOT NULL"), "family", ISOLATE_KEYS
    )
    return cells.selectExpr(*ISOLATE_KEYS, "uniref50", "sum_proportion AS cell_value")


def apply_threshold(column: str, threshold: float, fill_value: float | None) -> Column:
    """Replace values that are null or at most ``threshold`` with ``fill_value``."""
    return (
        when(col(column) > threshold, col(column)).otherwise(fill_value).alias(column)
    )


def _select_source_cells(cells: DataFrame, source: str) -> DataFrame:
    """Select one source's cells, with the rounded value in a column named after the source."""
    source_cells = cells.filter(col("type") == source)
    return source_cells.select(*AXES, round_weight("cell_value").alias(source))


def _flag_in_reads(df: DataFrame, cells: DataFrame, axis: str) -> DataFrame:
    """Add ``{axis}_in_reads``: whether the row's label on that axis is in the reads matrix."""
    flag_column = f"{axis}_in_reads"
    reads_labels = (
        _select_source_cells(cells, READS)
        .select(axis, lit(True).alias(flag_column))
        .distinct()
    )
    return df.join(reads_labels, axis, "left").fillna({flag_column: False})


def _get_axis_names(cells: DataFrame) -> DataFrame:
    return (
        _select_source_cells(cells, ASSEMBLED)
        .unpivot([], list(AXES), "axis", "name")
        .distinct()
    )


def align_sources(cells: DataFrame, positions: DataFrame) -> DataFrame:
    """Join both sources' values onto a dense grid, with null for empty cells.

    ``positions`` defines the grid as ``axis, name, position``. Each column is exploded into its row
    positions, so the grid is built in parallel and needs only equi-joins.
    """
    rows = positions.filter("axis = 'isolate'").selectExpr(
        "name AS isolate", "int(position) AS row_position"
    )
    columns = positions.filter("axis = 'go'").selectExpr(
        "name AS go", "int(position) AS column_position"
    )
    return (
        columns.selectExpr(
            "*", f"explode(sequence(0, {rows.count() - 1})) AS row_position"
        )
        .join(rows, "row_position")
        .join(_select_source_cells(cells, ASSEMBLED), list(AXES), "left")
        .join(_select_source_cells(cells, READS), list(AXES), "left")
    )


def flag_missing_terms(cells: DataFrame) -> DataFrame:
    """Flag the assembled matrix's terms that are missing from the reads matrix, and count them."""
    terms = _flag_in_reads(
        _select_source_cells(cells, ASSEMBLED).select("go").distinct(), cells, "go"
    )
    flagged = terms.selectExpr("go", "NOT go_in_reads AS is_missing")
    n_missing = flagged.filter("is_missing").agg(count("*"))
    return flagged.withColumn("n_missing", n_missing.scalar())


def build_threshold_heatmap(
    cells: DataFrame, thresholds: Mapping[str, float] = NOISE_THRESHOLDS
) -> DataFrame:
    """Align both matrices on the assembled matrix's axes, with noise set to null.

    ``reads`` is 0 where the whole row or column is missing from the reads matrix.
    """
    grid = align_sources(
        cells, add_dense_index(_get_axis_names(cells), ["axis"], "name", "position")
    )
    for axis in AXES:
        grid = _flag_in_reads(grid, cells, axis)
    reads = when(
        expr("isolate_in_reads AND go_in_reads"),
        apply_threshold(READS, thresholds[READS], None),
    )
    return grid.select(
        *AXES,
        apply_threshold(ASSEMBLED, thresholds[ASSEMBLED], None),
        reads.otherwise(0.0).alias(READS),
    )


def compute_axis_distances(
    cells: DataFrame, threshold: float = NOISE_THRESHOLDS[ASSEMBLED]
) -> DataFrame:
    """Compute the assembled matrix's pairwise row and column distances, with noise set to 0."""
    values = _select_source_cells(cells, ASSEMBLED).select(
        *AXES, apply_threshold(ASSEMBLED, threshold, 0.0)
    )

    def compute_distances(axis: str, feature_axis: str) -> DataFrame:
        entries = values.select(axis, feature_axis, ASSEMBLED).toDF(
            "name", "feature", "value"
        )
        return compute_euclidean_distances(entries).select(lit(axis).alias("axis"), "*")

    return compute_distances("isolate", "go").union(compute_distances("go", "isolate"))


def cluster_axes(
    cells: DataFrame, threshold: float = NOISE_THRESHOLDS[ASSEMBLED]
) -> Dendrograms:
    """Cluster the assembled matrix's isolates and terms by average linkage."""
    return average_linkage(
        _get_axis_names(cells), compute_axis_distances(cells, threshold)
    )


def build_clustered_heatmap(
    cells: DataFrame, thresholds: Mapping[str, float] = NOISE_THRESHOLDS
) -> DataFrame:
    """Align both matrices in the assembled matrix's leaf order, with noise and empty cells as 0."""
    grid = align_sources(
        cells, cluster_axes(cells, thresholds[ASSEMBLED]).leaf_positions()
    )
    return _flag_in_reads(grid, cells, "go").select(
        *AXES,
        "row_position",
        "column_position",
        apply_threshold(ASSEMBLED, thresholds[ASSEMBLED], 0.0),
        apply_threshold(READS, thresholds[READS], 0.0),
        expr("NOT go_in_reads AS is_missing"),
    )
