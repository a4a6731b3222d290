"""Match isolates to samples through their shared protein clusters.

Both sides are aggregated to one row per cluster before the join, regardless of how many reads hit
it. The join is split into several parts for skewed clusters that occur nearly everywhere.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    posexplode,
    row_number,
    struct,
)

from proteotally.functions.scores import round_weight
from proteotally.operators.annotation import count_cluster_terms
from proteotally.operators.ranking import add_dense_index
from proteotally.operators.skew import fan_out_join
from proteotally.operators.weighting import compute_sample_totals
from proteotally.schemas import ISOLATE_KEYS
from proteotally.workspace import materialize

# Maximum length of the arrays in which a cluster's terms and samples are shuffled.
MAX_LISTED = 64


def aggregate_isolate_clusters(weighted_hits: DataFrame) -> DataFrame:
    """Return the total weight, hit count and smallest query ID per source, isolate and cluster."""
    return weighted_hits.groupBy(*ISOLATE_KEYS, "sseqid").agg(
        F.sum("proportion").alias("sum_proportion"),
        count("*").alias("n_hits"),
        F.min("qseqid").alias("qseqid"),
    )


def term_matches(
    clusters: DataFrame,
    sample_abundance: DataFrame,
    mapping: DataFrame,
    by_isolate: bool = False,
) -> DataFrame:
    """Return the member-weighted abundance per isolate, sample, shared cluster and term.

    Terms and samples are exploded after the last shuffle, so their cross product is never shuffled.
    With ``by_isolate``, the output is rebalanced by isolate, ready to be written that way.
    """
    terms = _collect_per_cluster(
        count_cluster_terms(mapping), struct("go", "n_members"), "terms"
    )
    samples = materialize(
        _collect_per_cluster(sample_abundance, col("sample_id"), "samples")
    )
    annotated = materialize(clusters.drop("qseqid").join(terms, "sseqid"))
    joined = fan_out_join(annotated, samples, "sseqid", [*ISOLATE_KEYS, "terms"])
    return (
        (joined.hint("rebalance", *ISOLATE_KEYS) if by_isolate else joined)
        .selectExpr("* EXCEPT (terms)", "inline(terms)")
        .selectExpr(
            *ISOLATE_KEYS,
            "explode(samples) AS sample_id",
            "sseqid AS matching_uniref90",
            "go",
            "n_members * sum_proportion AS sum_isolate_proportion",
            "n_members * n_hits AS num_of_proportion",
        )
    )


def _collect_per_cluster(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Collect each cluster's values into arrays of at most ``MAX_LISTED`` elements."""
    row_index = row_number().over(Window.partitionBy("sseqid").orderBy("value")) - 1
    return (
        df.select("sseqid", value.alias("value"))
        .withColumn("part", floor(row_index / MAX_LISTED))
        .groupBy("sseqid", "part")
        .agg(collect_list(struct("value")).alias("listed"))
        .select("sseqid", col("listed.value").alias(name))
    )


def best_matches(clusters: DataFrame, sample_abundance: DataFrame) -> DataFrame:
    """Return, per isolate and sample, the shared cluster that is most abundant in the sample.

    Ties go to the smallest query, then the smallest cluster. Comparing those strings requires a
    sort-based aggregation, so the sample rows are first filtered to the possible best matches.
    """
    pair_keys = [*ISOLATE_KEYS, "sample_id"]
    samples = sample_abundance.withColumn(
        "shortfall", -round_weight("sseqid_proportion_sum")
    )
    match = struct("shortfall", "qseqid", "sseqid", "sseqid_proportion_sum")
    return (
        fan_out_join(clusters, _contenders(clusters, samples), "sseqid", ISOLATE_KEYS)
        .groupBy(*pair_keys)
        .agg(F.min(match).alias("best"))
        .select(*pair_keys, "best.*")
        .drop("shortfall")
    )


def _contenders(clusters: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep the ``samples`` rows whose ``shortfall`` equals some isolate's minimum in that sample.

    ``shortfall`` is the negated abundance. A numeric minimum needs no sort, so a task holds one
    entry per isolate and sample, regardless of how many clusters they share. Nulls sort first, as
    they do when matches are compared.
    """
    shortfall = coalesce("shortfall", lit(float("-inf")))
    min_shortfalls = materialize(
        fan_out_join(clusters, samples, "sseqid", ISOLATE_KEYS)
        .groupBy(*ISOLATE_KEYS, "sample_id")
        .agg(F.min(shortfall).alias("least"))
        .selectExpr("sample_id AS sample", "least")
        .distinct()
    )
    is_minimum = col("sample_id").eqNullSafe(col("sample")) & (
        shortfall == col("least")
    )
    return materialize(samples.join(min_shortfalls, is_minimum, "left_semi"))


def summarize_matches(clusters: DataFrame, sample_abundance: DataFrame) -> DataFrame:
    """Return each isolate's matched sample and cluster counts and its maximum sample abundance.

    Each cluster's samples are aggregated into a bitmap before the join with the isolates.
    """
    sample_indices = materialize(
        add_dense_index(sample_abundance, [], "sample_id", "sample_no")
    )
    bitmap_words = (
        sample_abundance.join(sample_indices, "sample_id")
        .groupBy("sseqid", expr("sample_no DIV 64 AS word"))
        .agg(
            expr("bit_or(shiftleft(1L, int(sample_no % 64))) AS bits"),
            F.max("sseqid_proportion_sum").alias("highest"),
        )
    )
    bitmaps = bitmap_words.groupBy("sseqid").agg(
        collect_list(struct("word", "bits")).alias("bitmap"),
        F.max("highest").alias("highest"),
    )
    return (
        clusters.join(bitmaps, "sseqid")
        .select(*ISOLATE_KEYS, "highest", posexplode("bitmap"))
        .groupBy(*ISOLATE_KEYS, "col.word")
        .agg(
            expr("bit_count(bit_or(col.bits)) AS n_samples"),
            expr("count_if(pos = 0) AS n_clusters"),
            F.max("highest").alias("highest"),
        )
        .groupBy(*ISOLATE_KEYS)
        .agg(
            F.sum("n_samples").alias("num_distinct_samples"),
            F.sum("n_clusters").alias("num_distinct_clusters"),
            F.max("highest").alias("max_sample_abundance"),
        )
    )


def compute_containment(clusters: DataFrame, sample_abundance: DataFrame) -> DataFrame:
    """Count the shared clusters per isolate and sample.

    Also returns them as a fraction of the isolate's clusters and of the sample's total weight.
    """
    cluster_counts = clusters.groupBy(*ISOLATE_KEYS).agg(count("*").alias("n_clusters"))
    return (
        fan_out_join(clusters, sample_abundance, "sseqid", ISOLATE_KEYS)
        .groupBy(*ISOLATE_KEYS, "sample_id")
        .agg(
            count("*").alias("n_shared"),
            F.sum("sseqid_proportion_sum").alias("shared_weight"),
        )
        .join(cluster_counts, list(ISOLATE_KEYS))
        .join(compute_sample_totals(sample_abundance), "sample_id")
        .selectExpr(
            *ISOLATE_KEYS,
            "sample_id",
            "n_shared",
            "n_shared / n_clusters AS containment",
            "shared_weight / total_weight AS sample_share",
        )
    )
