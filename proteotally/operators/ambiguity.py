"""Resolve multi-mapped reads by re-estimating abundance or grouping the clusters they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from proteotally.functions.scores import DEFAULT_TOP_X, is_within_top_x
from proteotally.operators.components import connected_components
from proteotally.operators.skew import AttachFn, SkewAwareGroups
from proteotally.operators.weighting import apply_per_read
from proteotally.schemas import SAMPLE
from proteotally.workspace import release_materialized, materialize

READ_KEYS = ["sample_id", "qseqid"]
SAMPLE_CLUSTER_KEYS = ["sample_id", "sseqid"]
CLASS_KEYS = ["class_no", "own_read"]

# A read with more retained hits than this skips collect_list and forms a singleton class.
MAX_LISTED_HITS = 256

# Truncate the lineage after this many iterations.
ITERATIONS_PER_PLAN = 5


def _build_equivalence_classes(weighted_hits: DataFrame) -> DataFrame:
    """Group a sample's reads with identical hits into classes, and return class-to-cluster edges.

    A class of ``n_reads`` reads is identified by ``class_no``, or by ``own_read`` for a read with
    more than ``MAX_LISTED_HITS`` hits.
    """
    is_within_limit = col("n_hits") <= MAX_LISTED_HITS
    class_edges = (
        weighted_hits.filter(is_within_limit)
        .groupBy(*READ_KEYS)
        .agg(sort_array(collect_list("sseqid")).alias("clusters"))
        .groupBy("sample_id", "clusters")
        .agg(count("*").alias("n_reads"))
        .withColumn("class_no", monotonically_increasing_id())
        .selectExpr(
            "*",
            "size(clusters) AS n_hits",
            "clusters[0] != element_at(clusters, -1) AS is_split",
        )
        .selectExpr(
            "* EXCEPT (clusters)", "explode(clusters) AS sseqid", "1L AS copies"
        )
    )
    singleton_edges = (
        weighted_hits.filter(~is_within_limit)
        .groupBy(*READ_KEYS, "n_hits", "sseqid")
        .agg(
            count("*").alias("copies"),
            lit(1).alias("n_reads"),
            lit(True).alias("is_split"),
        )
        .withColumn("own_read", struct(*READ_KEYS))
        .drop("qseqid")
    )
    return class_edges.unionByName(singleton_edges, allowMissingColumns=True)


def reestimate_abundance(weighted_hits: DataFrame, iterations: int = 10) -> DataFrame:
    """Return abundance under an equal split and after expectation-maximization (EM).

    Each iteration distributes a read's weight over its retained hits in proportion to their
    clusters' current abundance. EM runs on equivalence classes of reads, so its cost scales with
    a sample's diversity rather than its depth. Reads that map to one cluster are pre-aggregated
    into ``settled``. Only the remaining edges are shuffled between classes and clusters, using
    numeric ids.
    """
    edges = materialize(_build_equivalence_classes(weighted_hits))
    initial_abundance = materialize(
        edges.withColumn("share", expr("n_reads * copies / n_hits"))
        .groupBy(*SAMPLE_CLUSTER_KEYS)
        .agg(
            expr("sum(share) AS weight"), expr("sum(IF(is_split, 0, share)) AS settled")
        )
        .withColumn("cell", monotonically_increasing_id())
    )
    edge_cols = [*CLASS_KEYS, "copies", "n_reads", "cell", "settled"]
    state = checkpoint = materialize(
        edges.filter("is_split")
        .join(initial_abundance, SAMPLE_CLUSTER_KEYS)
        .select(*edge_cols, "weight")
    )
    release_materialized(edges)
    by_class = SkewAwareGroups(state, CLASS_KEYS)
    by_cluster = SkewAwareGroups(state, ["cell"])

    def e_step(df: DataFrame, attach: AttachFn) -> DataFrame:
        df = attach(df, all_pull=expr("sum(copies * weight)"))
        return df.selectExpr(
            *edge_cols, "n_reads * (copies * weight) / all_pull AS share"
        )

    def m_step(df: DataFrame, attach: AttachFn) -> DataFrame:
        df = attach(df, gained=F.sum("share"))
        return df.selectExpr(*edge_cols, "settled + gained AS weight")

    # A step with hot keys scans its input twice, so the input must be materialized.
    for step_index, (groups, step) in enumerate(
        [(by_class, e_step), (by_cluster, m_step)] * iterations
    ):
        if step_index and (
            groups.hot is not None or step_index % (2 * ITERATIONS_PER_PLAN) == 0
        ):
            previous_checkpoint = checkpoint
            checkpoint = materialize(state)
            release_materialized(previous_checkpoint)
            state = checkpoint
        state = groups.apply(state, step)
    refined_abundance = materialize(
        state.groupBy("cell").agg(F.max("weight").alias("refined"))
    )
    release_materialized(checkpoint)
    return initial_abundance.join(refined_abundance, "cell", "left").selectExpr(
        *SAMPLE_CLUSTER_KEYS,
        "weight AS equal_abundance",
        "coalesce(refined, weight) AS refined_abundance"
    )


def indistinguishable_groups(
    hits: DataFrame, top_x: float = DEFAULT_TOP_X
) -> DataFrame:
    """Group clusters into connected components linked by shared reads, across all samples.

    Each read links its clusters only to the one with the smallest id. This star graph has the
    same components as linking every pair.
    """
    is_top_hit = is_within_top_x(top_x)

    def build_star_edges(df: DataFrame, attach: AttachFn) -> DataFrame:
        return attach(
            df.filter(is_top_hit).select(*READ_KEYS, "sseqid").distinct(),
            hub=F.min("sseqid"),
        )

    edges = materialize(
        apply_per_read(hits, SAMPLE, build_star_edges).groupBy("sseqid", "hub").count()
    )
    components = connected_components(edges.select("sseqid", "hub")).toDF(
        "sseqid", "component"
    )
    clusters = materialize(
        edges.groupBy("sseqid")
        .agg(expr("sum(IF(sseqid = hub, count, 0)) AS n_reads"))
        .join(components, "sseqid", "left")
        .withColumn("component", coalesce("component", "sseqid"))
    )
    groups = clusters.groupBy("component").agg(
        F.min("sseqid").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("n_reads").alias("group_reads"),
    )
    return clusters.join(materialize(groups), "component").drop("component", "n_reads")
