"""Histograms, density curves and samples of each source's weights.

Per-source statistics have two rows, one per source, and are broadcast.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from proteotally.functions.scores import round_weight, uniform_hash
from proteotally.operators.ranking import add_running_totals
from proteotally.schemas import ISOLATE_KEYS
from proteotally.session import get_parallelism
from proteotally.workspace import materialize


def sample_values(
    abundance: DataFrame, fraction: float = 0.3, seed: int = 0
) -> DataFrame:
    """Sample each isolate abundance row with probability ``fraction`` by hashing its key.

    The sample is deterministic for a given seed, regardless of row order or partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    return abundance.filter(uniform_hash(lit(seed), *ISOLATE_KEYS, "sseqid") < fraction)


def count_log_values(df: DataFrame, weight_col: str) -> DataFrame:
    """Return the log10 ``x`` and frequency ``copies`` of each distinct positive weight per source.

    Weights are sums of a few simple fractions and have low cardinality, so the result is much
    smaller than ``df``.
    """
    return materialize(
        df.groupBy("type", round_weight(weight_col).alias("weight"))
        .agg(count("*").alias("copies"))
        .filter("weight > 0")
        .selectExpr("type", "log10(weight) AS x", "copies")
    )


def _compute_summary_stats(value_counts: DataFrame) -> DataFrame:
    return value_counts.groupBy("type").agg(
        F.sum("copies").alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        expr("sum(x * copies) / sum(copies) AS mean"),
    )


def _compute_interquartile_range(value_counts: DataFrame) -> DataFrame:
    """Compute the exact, linearly interpolated IQR from running counts, not a per-group sort."""

    def build_quantile_sql(fraction: float) -> str:
        # Each value occupies sorted positions running_total - copies through running_total - 1.
        position = f"{fraction}D * (group_total - 1)"
        distance = f"greatest(running_total - copies - {position}, {position} - running_total + 1, 0)"
        return f"sum(x * greatest(1 - {distance}, 0))"

    ranked = add_running_totals(value_counts, ["type"], ["x"], "copies")
    return ranked.groupBy("type").agg(
        expr(f"{build_quantile_sql(0.75)} - {build_quantile_sql(0.25)} AS iqr")
    )


def compute_log_histogram(
    value_counts: DataFrame, bins: int | None = None
) -> DataFrame:
    """Build an equal-width histogram of :func:`count_log_values` over each source's range.

    Empty bins are included. ``bins`` defaults to the larger of the Sturges and Freedman-Diaconis
    estimates.
    """
    bin_params = _compute_summary_stats(value_counts)
    n_bins = bins
    if bins is None:
        bin_params = bin_params.join(
            broadcast(_compute_interquartile_range(value_counts)), "type"
        )
        sturges = "length(bin(n - 1)) + 1"
        n_bins = f"greatest({sturges}, ceil(try_divide((hi - lo) * cbrt(n), 2 * iqr)))"
    bin_params = materialize(
        bin_params.selectExpr("*", f"int(IF(hi = lo, 1, {n_bins})) AS n_bins")
    )
    # The epsilon prevents rounding error from assigning a value on a bin edge to the lower bin.
    bin_index = "IF(hi = lo, 0, floor(n_bins * (x - lo) / (hi - lo) + 1e-9))"
    bin_counts = (
        value_counts.join(broadcast(bin_params), "type")
        .groupBy("type", expr(f"int(least({bin_index}, n_bins - 1)) AS bin"))
        .agg(F.sum("copies").alias("n_values"))
    )
    return (
        bin_params.selectExpr("*", "explode(sequence(0, n_bins - 1)) AS bin")
        .join(bin_counts, ["type", "bin"], "left")
        .fillna({"n_values": 0})
        .selectExpr(
            "type",
            "bin",
            "lo + bin * (hi - lo) / n_bins AS log_low",
            "lo + (bin + 1) * (hi - lo) / n_bins AS log_high",
            "n_values",
            "100 * n_values / n AS percent",
        )
    )


def estimate_log_density(value_counts: DataFrame, n_points: int = 200) -> DataFrame:
    """Compute the exact Gaussian KDE of :func:`count_log_values` using Scott's bandwidth."""
    kde_params = (
        value_counts.join(
            broadcast(_compute_summary_stats(value_counts).filter("hi > lo")), "type"
        )
        .groupBy("type", "n", "lo", "hi")
        .agg(expr("sum(copies * pow(x - mean, 2)) AS squares"))
        .selectExpr("*", "pow(n, -0.2) * sqrt(squares / (n - 1)) AS bandwidth")
    )
    kernel = "exp(-0.5 * pow((log_value - x) / bandwidth, 2)) / (n * bandwidth)"
    return (
        value_counts.repartition(get_parallelism(value_counts.sparkSession))
        .join(broadcast(kde_params), "type")
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point")
        .selectExpr("*", f"lo + point * (hi - lo) / {n_points - 1} AS log_value")
        .groupBy("type", "point")
        .agg(
            F.min("log_value").alias("log_value"),
            (expr(f"sum(copies * {kernel})") / math.sqrt(2 * math.pi)).alias("density"),
        )
    )
