"""GO term statistics: enrichment per isolate and pairwise correlation across samples."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    when,
)

from proteotally.functions.kernels import register_pickle_by_value
from proteotally.functions.scores import round_share
from proteotally.operators.annotation import explode_cluster_terms
from proteotally.operators.pairwise import compute_correlations
from proteotally.operators.skew import fan_out_join
from proteotally.schemas import ISOLATE_KEYS
from proteotally.workspace import materialize

register_pickle_by_value(__name__)

MIN_PROBABILITY = 1e-250


def compute_term_enrichment(abundance: DataFrame, mapping: DataFrame) -> DataFrame:
    """Test each GO term for over-representation among the clusters of each source and isolate.

    The background is all clusters with at least one term. ``p_value`` is the hypergeometric upper
    tail, and ``q_value`` is its Benjamini-Hochberg adjustment over all background terms. The window
    partitions used for the adjustment hold one row per term.
    """
    cluster_terms = materialize(
        explode_cluster_terms(mapping).filter("sseqid IS NOT NULL").distinct()
    )
    background = materialize(cluster_terms.select("sseqid").distinct())
    term_counts = materialize(
        cluster_terms.groupBy("go").agg(count("*").alias("n_background"))
    )
    drawn = materialize(
        abundance.join(background, "sseqid").select(*ISOLATE_KEYS, "sseqid")
    )
    population = lit(background.count()).cast("bigint")
    n_terms = term_counts.count()

    p_value_udf = arrow_udf(hypergeometric_tail, "double")
    test_results = (
        fan_out_join(drawn, cluster_terms, "sseqid", ISOLATE_KEYS)
        .groupBy(*ISOLATE_KEYS, "go")
        .agg(count("*").alias("n_clusters"))
        .join(term_counts, "go")
        .join(
            drawn.groupBy(*ISOLATE_KEYS).agg(count("*").alias("n_drawn")),
            list(ISOLATE_KEYS),
        )
        .withColumn(
            "p_value", p_value_udf("n_clusters", "n_drawn", "n_background", population)
        )
    )
    isolate_window = Window.partitionBy(*ISOLATE_KEYS)
    ranked = test_results.withColumn(
        "rank", count("*").over(isolate_window.orderBy("p_value"))
    )
    scaled_p = least(col("p_value") * n_terms / col("rank"), lit(1.0))
    q_value = greatest(
        F.min(scaled_p).over(isolate_window.orderBy(desc("p_value"))), "p_value"
    )
    return ranked.withColumn("q_value", q_value).select(
        *ISOLATE_KEYS,
        "go",
        "n_clusters",
        "n_background",
        (col("n_drawn") * col("n_background") / population).alias("expected_clusters"),
        *(
            expr(f"IF({col_name} < {MIN_PROBABILITY}, 0, {col_name}) AS {col_name}")
            for col_name in ("p_value", "q_value")
        ),
    )


def hypergeometric_tail(
    found: pa.Array, drawn: pa.Array, marked: pa.Array, population: pa.Array
) -> pa.Array:
    """Return the probability of drawing at least ``found`` marked items without replacement."""
    k, n, n_marked, size = np.array([found, drawn, marked, population], float)
    # At or below the mean, sum the smaller complementary tail, in terms of unmarked items drawn.
    use_complement = k * size <= n * n_marked
    k, n_marked = np.where(use_complement, n - k + 1, k), np.where(
        use_complement, size - n_marked, n_marked
    )
    indices, tail = np.flatnonzero(k <= np.minimum(n, n_marked)), np.zeros(len(k))
    k, n, n_marked, size = k[indices], n[indices], n_marked[indices], size[indices]
    pmf = np.exp(
        _log_choose(n_marked, k)
        + _log_choose(size - n_marked, n - k)
        - _log_choose(size, n)
    )
    while len(indices):
        tail[indices] += pmf
        pmf, k = (
            pmf * (n_marked - k) * (n - k) / ((k + 1) * (size - n_marked - n + k + 1)),
            k + 1,
        )
        unconverged = pmf > tail[indices] * 1e-17
        indices, pmf, k, n, n_marked, size = (
            arr[unconverged] for arr in (indices, pmf, k, n, n_marked, size)
        )
    return pa.array(np.where(use_complement, 1 - tail, tail).clip(0, 1))


def _log_choose(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(
        np.concatenate([n, k, n - k]), return_inverse=True
    )
    log_factorials = np.array([math.lgamma(value + 1) for value in unique_values])
    log_fact_n, log_fact_k, log_fact_n_minus_k = log_factorials[inverse].reshape(3, -1)
    return log_fact_n - log_fact_k - log_fact_n_minus_k


def find_coabundant_terms(
    profile: DataFrame,
    n_samples: int,
    min_prevalence: float = 0.2,
    min_correlation: float = 0.6,
) -> DataFrame:
    """Return pairs of prevalent terms with a strong positive or negative Spearman correlation.

    ``profile`` has columns ``sample_id, go, relative_abundance``; missing rows count as 0. Ranks
    are shifted so that a term's zeros have rank 0, which keeps the data sparse without changing
    the coefficients.
    """
    term_window = Window.partitionBy("go")
    value_window = term_window.orderBy("value")
    is_positive = col("value") > 0
    n_zeros = n_samples - count_if(is_positive).over(term_window)
    n_ties = count("*").over(
        value_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    shifted_rank = count_if(is_positive).over(value_window) + (n_zeros - n_ties) / 2
    ranks = (
        profile.withColumn("value", round_share("relative_abundance"))
        .select(
            col("go").alias("name"),
            col("sample_id").alias("feature"),
            when(is_positive, shifted_rank).otherwise(0.0).alias("value"),
            round_share(count("*").over(term_window) / n_samples).alias("prevalence"),
        )
        .filter(col("prevalence") >= min_prevalence)
    )
    correlations = compute_correlations(
        materialize(ranks.drop("prevalence")), n_samples, min_correlation
    )
    return correlations.toDF("go_a", "go_b", "n_shared", "correlation")
