"""Classifier that predicts from raw reads alone whether a cluster is present in the assembly."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    stddev_pop,
)

from proteotally.operators.ranking import add_dense_index, add_running_totals
from proteotally.schemas import ASSEMBLED, READS
from proteotally.workspace import materialize

HOLDOUT_INTERVAL = 3

# A feature gets a nonzero coefficient only if its effect exceeds this many standard errors.
L1_PENALTY = 4.0
# Read abundance, the first feature, is barely penalized and always gets a positive coefficient.
ABUNDANCE_PENALTY_DIVISOR = 20.0
MIN_ABUNDANCE_WEIGHT = 0.01

FEATURES = (
    "ln(read_abundance)",
    "ln(read_abundance / mean_abundance)",
    "log1p(n_unshared)",
    "ln(best_score)",
    "mean_perc",
    "ln(n_isolates)",
)


def _build_labelled_examples(weighted_hits: DataFrame) -> DataFrame:
    """Build one labelled row per isolate and cluster with read hits.

    Only isolates that have both read and assembly hits are included.
    """
    reads_filter = f"FILTER (WHERE type = '{READS}')"
    cluster_stats = materialize(
        weighted_hits.groupBy("isolate", "sseqid").agg(
            expr(f"any(type = '{ASSEMBLED}') AS in_assembly"),
            expr(f"sum(proportion) {reads_filter} AS read_abundance"),
            expr(f"count_if(n_hits = 1) {reads_filter} AS n_unshared"),
            expr(f"max(bitscore) {reads_filter} AS best_score"),
            expr(f"avg(perc) {reads_filter} AS mean_perc"),
        )
    )
    eligible_isolates = materialize(
        cluster_stats.groupBy("isolate")
        .agg(
            avg("read_abundance").alias("mean_abundance"),
            F.max("in_assembly").alias("assembled"),
        )
        .filter("assembled AND mean_abundance IS NOT NULL")
    )
    read_clusters = cluster_stats.filter("read_abundance IS NOT NULL")
    return (
        read_clusters.join(
            read_clusters.groupBy("sseqid").agg(count("*").alias("n_isolates")),
            "sseqid",
        )
        .join(eligible_isolates, "isolate")
        .join(
            add_dense_index(eligible_isolates, [], "isolate", "isolate_no"), "isolate"
        )
        .selectExpr("*", f"isolate_no % {HOLDOUT_INTERVAL} = 0 AS held_out")
    )


def compute_roc_auc(
    df: DataFrame, label_col: str, *score_cols: str
) -> dict[str, float]:
    """Compute the exact ROC AUC of each score column. Both classes must be present."""
    counts_by_score = (
        df.unpivot(label_col, list(score_cols), "name", "score")
        .groupBy("name", "score")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    auc_expr = "sum(positives * (running_total - negatives / 2) / group_total) / sum(positives)"
    ranked = add_running_totals(counts_by_score, ["name"], ["score"], "negatives")
    return dict(ranked.groupBy("name").agg(expr(auc_expr)).collect())


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a lasso logistic regression and return the predicted probability as a column expression."""
    features = [expr(x) for x in FEATURES]
    label = col("in_assembly").cast("double")
    n_rows, label_stddev, *feature_stddevs = train_df.select(
        count("*"), *map(stddev_pop, [label, *features])
    ).first()
    if not label_stddev:
        return expr("read_abundance / (1 + read_abundance)")
    scales = [1 / stddev if stddev > 1e-9 else 0.0 for stddev in feature_stddevs]
    scales[0] *= ABUNDANCE_PENALTY_DIVISOR
    scaled_features = array_to_vector(
        array(*(x * scale for x, scale in zip(features, scales)))
    )
    model = LogisticRegression(
        regParam=L1_PENALTY * label_stddev / math.sqrt(n_rows),
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
    ).fit(train_df.select(scaled_features.alias("features"), label.alias("label")))
    weights = [
        float(weight) * scale
        for weight, scale in zip(model.coefficients.toArray(), scales)
    ]
    weights[0] = max(weights[0], MIN_ABUNDANCE_WEIGHT)
    logit = sum(x * weight for x, weight in zip(features, weights))
    return 1 / (1 + exp(-logit - model.intercept))


def predict_assembly_presence(weighted_hits: DataFrame) -> DataFrame:
    """Train on two thirds of the isolates with both reads and an assembly, and score the rest.

    Every third isolate in name order is held out. All features are derived from reads.
    """
    examples = materialize(_build_labelled_examples(weighted_hits))
    probability = _fit_logistic_regression(examples.filter("NOT held_out"))
    return examples.filter("held_out").select(
        "isolate",
        "sseqid",
        "read_abundance",
        "in_assembly",
        probability.alias("probability"),
    )
