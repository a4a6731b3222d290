"""Sequencing depth metrics: per-protein coverage and per-sample rarefaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from proteotally.operators.skew import skew_aware_lookup_join
from proteotally.workspace import materialize

SAMPLE_CLUSTER_KEYS = ["sample_id", "sseqid"]
DEPTH_PERCENTS = tuple(range(10, 101, 10))
# For probabilities p below e^-40, 1 - p rounds to 1 in double precision.
NEGLIGIBLE_LOG_PROBABILITY = 40


def compute_breadth_and_depth(
    weighted_hits: DataFrame, cluster_sequences: DataFrame
) -> DataFrame:
    """Compute the breadth and depth of protein coverage per sample and cluster.

    ``copies_per_million`` is the abundance per residue, normalized within the sample. All metrics
    except abundance are null for a cluster without a sequence, and coverage is null if no hit has
    both coordinates. Hits are pre-aggregated by start position, so the protein length bounds the
    window partition size. Hits on skewed clusters are joined to their lengths without a shuffle.
    """
    hits = materialize(
        weighted_hits.select(*SAMPLE_CLUSTER_KEYS, "sstart", "send", "proportion")
    )
    lengths = cluster_sequences.selectExpr(
        "sseqid", "nullif(length(residues), 0) cluster_length"
    )
    clipped_end = "least(greatest(sstart, send), cluster_length)"
    intervals = (
        skew_aware_lookup_join(hits, lengths, ["sseqid"], "left")
        .withColumn(
            "is_placed", expr("bigint(sstart) + send + cluster_length IS NOT NULL")
        )
        .selectExpr(
            "*",
            "IF(is_placed, greatest(least(sstart, send), 1L) - 1, NULL) AS start",
            f"IF(is_placed, greatest({clipped_end}, start), NULL) AS end",
        )
        .groupBy(*SAMPLE_CLUSTER_KEYS, "cluster_length", "start")
        .agg(
            F.max("end").alias("end"),
            F.sum("proportion").alias("weight"),
            expr("sum(proportion * (end - start)) AS residue_weight"),
        )
    )
    preceding_window = (
        Window.partitionBy(*SAMPLE_CLUSTER_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = least(
        greatest("start", F.max("end").over(preceding_window)), "end"
    )
    coverage = materialize(
        intervals.withColumn("newly_covered", col("end") - uncovered_start)
        .groupBy(*SAMPLE_CLUSTER_KEYS, "cluster_length")
        .agg(
            F.sum("weight").alias("abundance"),
            F.sum("newly_covered").cast("int").alias("covered_residues"),
            F.sum("residue_weight").alias("residue_weight"),
        )
    )
    totals = coverage.groupBy("sample_id").agg(
        expr("sum(abundance / cluster_length) AS all_copies")
    )
    return coverage.join(materialize(totals), "sample_id").selectExpr(
        *SAMPLE_CLUSTER_KEYS,
        "abundance",
        "cluster_length",
        "covered_residues",
        "covered_residues / cluster_length AS breadth",
        "residue_weight / cluster_length AS mean_depth",
        "1e6 * abundance / cluster_length / all_copies AS copies_per_million",
    )


def compute_rarefaction(
    weighted_hits: DataFrame, percents: Sequence[int] = DEPTH_PERCENTS
) -> DataFrame:
    """Return the expected number of clusters detected per sample at each percentage of its reads.

    A cluster is missed if none of its reads is sampled. That probability depends only on its read
    count, so it is computed once per sample, percentage and read count (Hurlbert, 1971).
    """
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError("percents must be above 0 and at most 100")
    detections = materialize(
        weighted_hits.select("sample_id", "qseqid", "sseqid").distinct()
    )
    depths = detections.groupBy("sample_id").agg(
        count_distinct("qseqid").alias("all_reads")
    )
    frequency_spectrum = (
        detections.groupBy(*SAMPLE_CLUSTER_KEYS)
        .agg(count("*").alias("own_reads"))
        .groupBy("sample_id", "own_reads")
        .agg(count("*").alias("n_clusters"))
    )
    n_factors = (
        f"least(own_reads, ceil({100 * NEGLIGIBLE_LOG_PROBABILITY} / depth_percent))"
    )
    miss_probability = f"""aggregate(
        sequence(0, {n_factors} - 1),
        1D,
        (chance, n) -> chance * greatest(all_reads - n_reads - n, 0) / (all_reads - n)
    )"""
    return (
        frequency_spectrum.join(depths, "sample_id")
        .withColumn("depth_percent", explode(lit(list(percents))))
        .withColumn("n_reads", expr("(all_reads * depth_percent + 99) DIV 100"))
        .groupBy("sample_id", "depth_percent", "n_reads")
        .agg(expr(f"sum(n_clusters * (1 - {miss_probability})) AS expected_clusters"))
    )
