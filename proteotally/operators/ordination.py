"""PCA and k-means clustering of the samples' functional profiles.

A sample's profile holds, for each GO term, the relative abundance of the clusters annotated with
that term. The profile matrix stays distributed. Each vector has one element per sample or per
term, so its size does not depend on the number of reads or clusters.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    avg,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    posexplode,
    sort_array,
    xxhash64,
    zip_with,
)

from proteotally.operators.profiles import build_term_profile
from proteotally.operators.ranking import add_dense_index
from proteotally.sources.tables import create_local_df
from proteotally.workspace import materialize

SCORE_SCHEMA = {
    "slot": "bigint",
    "component": "int",
    "score": "double",
    "variance_share": "double",
}

# Explained variance ratios and score differences below these tolerances are floating-point noise.
MIN_VARIANCE_SHARE = 1e-12
MIN_SCORE = 1e-10

KMEANS_RESTARTS = 8
KMEANS_MAX_ITERATIONS = 1_000


def _build_profiles(abundance: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return ``sample_id, go, share``, rounded so that proportional samples get equal profiles."""
    return materialize(
        build_term_profile(abundance, mapping).selectExpr(
            "sample_id", "go", "rint(relative_abundance * 1e12) / 1e12 AS share"
        )
    )


def _collect_dense_array(length: int) -> Column:
    """Aggregate sparse ``slot, share`` rows into a zero-filled array of ``length`` elements."""
    entries = sort_array(
        collect_list(expr("IF(slot IS NULL, NULL, struct(slot, share))"))
    )
    with_sentinel = array_append(
        entries, expr(f"struct({length}L AS slot, 0D AS share)")
    )
    prev_indices = array_prepend(entries["slot"], lit(-1).cast("bigint"))

    def pad_with_zeros(entry: Column, prev_index: Column) -> Column:
        zeros = array_repeat(lit(0.0), (entry["slot"] - prev_index - 1).cast("int"))
        return array_append(zeros, entry["share"])

    return F.slice(
        flatten(zip_with(with_sentinel, prev_indices, pad_with_zeros)), 1, length
    )


def compute_principal_components(
    abundance: DataFrame, mapping: DataFrame, n_components: int = 3
) -> DataFrame:
    """Return each sample's scores on the top principal components of centered, unscaled profiles.

    With terms as rows, the scores are the right singular vectors times the singular values.
    Each component's sign is chosen so that its largest-magnitude score is positive.
    """
    sample_index = materialize(add_dense_index(abundance, [], "sample_id", "slot"))
    n_samples = sample_index.count()
    centered_terms = materialize(
        _build_profiles(abundance, mapping)
        .join(sample_index, "sample_id")
        .groupBy("go")
        .agg(
            _collect_dense_array(n_samples).alias("shares"),
            (F.sum("share") / n_samples).alias("mean"),
        )
        .filter("array_min(shares) < array_max(shares)")
        .selectExpr("transform(shares, share -> share - mean) AS centered")
    )
    total_sum_of_squares = centered_terms.selectExpr(
        "sum(aggregate(centered, 0D, (sum, x) -> sum + x * x))"
    ).first()[0]
    score_rows = []
    if total_sum_of_squares:
        vectors = centered_terms.select(array_to_vector("centered").alias("centered"))
        matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors))
        svd = matrix.computeSVD(min(n_components, n_samples))
        for component, scores in enumerate((svd.V.toArray() * svd.s.toArray()).T, 1):
            variance_ratio = float(scores @ scores) / total_sum_of_squares
            max_abs_score = np.abs(scores).max()
            if variance_ratio > MIN_VARIANCE_SHARE and max_abs_score > MIN_SCORE:
                sign = np.sign(scores[np.abs(scores) > max_abs_score - MIN_SCORE][0])
                score_rows += [
                    (idx, component, x, variance_ratio)
                    for idx, x in enumerate(sign * scores)
                ]
    scores_df = create_local_df(abundance.sparkSession, score_rows, SCORE_SCHEMA)
    return sample_index.join(scores_df, "slot").drop("slot")


def assign_community_types(
    abundance: DataFrame, mapping: DataFrame, n_communities: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the samples into community types by running k-means to convergence.

    Each ``community`` is labelled with its smallest ``sample_id``. ``distance`` is the Euclidean
    distance from a sample to its community's centroid.
    """
    profiles = _build_profiles(abundance, mapping)
    term_index = add_dense_index(profiles, [], "go", "slot")
    vectors = materialize(
        abundance.select("sample_id")
        .distinct()
        .join(profiles.join(term_index, "go"), "sample_id", "left")
        .groupBy("sample_id")
        .agg(
            count("go").alias("n_terms"),
            _collect_dense_array(max(term_index.count(), 1)).alias("shares"),
        )
    )
    assignments = materialize(_assign_groups(vectors, n_communities, seed))
    community_labels = assignments.groupBy("group").agg(
        F.min("sample_id").alias("community")
    )
    exploded_shares = (
        vectors.join(assignments, "sample_id")
        .join(community_labels, "group")
        .select(
            "sample_id",
            "n_terms",
            "community",
            posexplode("shares").alias("slot", "share"),
        )
    )
    centroids = exploded_shares.groupBy("community", "slot").agg(
        avg("share").alias("mean")
    )
    return (
        exploded_shares.join(centroids, ["community", "slot"])
        .groupBy("sample_id", "n_terms", "community")
        .agg(expr("sqrt(sum(pow(share - mean, 2))) AS distance"))
    )


def _assign_groups(vectors: DataFrame, n_communities: int, seed: int) -> DataFrame:
    """Return ``sample_id, group`` from k-means, retrying if any group is empty.

    The number of groups is capped at the number of distinct profiles.
    """
    k = min(n_communities, vectors.select(xxhash64("shares")).distinct().count())
    if k < 2:
        return vectors.selectExpr("sample_id", "0 AS group")
    features_df = vectors.select(
        "sample_id", array_to_vector("shares").alias("features")
    )
    for attempt in range(KMEANS_RESTARTS):
        model = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=1e-10,
            maxIter=KMEANS_MAX_ITERATIONS,
            predictionCol="group",
        ).fit(features_df)
        if np.count_nonzero(model.summary.clusterSizes) == k:
            return model.transform(features_df).select("sample_id", "group")
    raise RuntimeError(f"k-means left a group empty in all {KMEANS_RESTARTS} attempts")
