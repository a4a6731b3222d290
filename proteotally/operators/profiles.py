"""Aggregate sample abundance by function, family and clade, and compare it across samples.

Most of these functions scan ``abundance`` more than once, so pass a stored or materialized table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, median, struct

from proteotally.functions.scores import round_weight
from proteotally.operators.annotation import count_cluster_families, count_cluster_terms
from proteotally.operators.pairwise import compute_overlaps
from proteotally.operators.ranking import (
    DEFAULT_COVERAGE,
    filter_by_coverage,
    add_cumulative_shares,
)
from proteotally.operators.skew import fan_out_join
from proteotally.operators.taxonomy import compute_cluster_clades
from proteotally.operators.weighting import compute_sample_totals
from proteotally.workspace import materialize

WEIGHT_COLUMN = "sseqid_proportion_sum"


def _join_annotations(abundance: DataFrame, annotations: DataFrame) -> DataFrame:
    """Join abundance to cluster annotations, salting skewed keys.

    A single cluster can occur in nearly every sample and also have very many annotations.
    """
    return fan_out_join(abundance, materialize(annotations), "sseqid", ["sample_id"])


def _build_profile(
    abundance: DataFrame, annotations: DataFrame, feature_col: str
) -> DataFrame:
    return (
        _join_annotations(abundance, annotations.select("sseqid", feature_col))
        .groupBy("sample_id", feature_col)
        .agg(count("*").alias("n_clusters"), F.sum(WEIGHT_COLUMN).alias("abundance"))
        .join(compute_sample_totals(abundance), "sample_id")
        .selectExpr("*", "abundance / total_weight AS relative_abundance")
        .drop("total_weight")
    )


def build_term_profile(abundance: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct cluster count and abundance per sample and GO term."""
    return _build_profile(abundance, count_cluster_terms(mapping), "go")


def build_family_profile(abundance: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct cluster count and abundance per sample and UniRef50 family."""
    return _build_profile(
        abundance,
        count_cluster_families(mapping.filter("uniref50 IS NOT NULL")),
        "uniref50",
    )


def build_taxon_profile(
    abundance: DataFrame, mapping: DataFrame, lineages: DataFrame
) -> DataFrame:
    """Return the cluster count and abundance per sample and clade.

    ``exclusive_abundance`` includes only the clusters found exclusively in that clade.
    """
    return (
        _join_annotations(abundance, compute_cluster_clades(mapping, lineages))
        .groupBy("sample_id", "taxon")
        .agg(
            count("*").alias("n_clusters"),
            F.sum(WEIGHT_COLUMN).alias("abundance"),
            expr(f"sum(IF(is_exclusive, {WEIGHT_COLUMN}, 0)) AS exclusive_abundance"),
        )
    )


def compute_annotated_shares(
    abundance: DataFrame, mapping: DataFrame, lineages: DataFrame
) -> DataFrame:
    """Return the fraction of each sample's total weight covered by each annotation type."""
    known_taxa = lineages.selectExpr("ncbi_taxon", "true AS has_lineage")
    predicates = {
        "share_in_mapping": "true",
        "share_with_go": "size(go) > 0",
        "share_with_family": "uniref50 IS NOT NULL",
        "share_with_lineage": "has_lineage",
    }
    cluster_flags = (
        mapping.join(known_taxa, "ncbi_taxon", "left")
        .groupBy("sseqid")
        .agg(
            *[
                expr(f"any({predicate}) AS {name}")
                for name, predicate in predicates.items()
            ]
        )
    )
    share_exprs = [
        expr(f"sum(IF({name}, {WEIGHT_COLUMN}, 0)) / sum({WEIGHT_COLUMN}) AS {name}")
        for name in predicates
    ]
    return (
        abundance.join(cluster_flags, "sseqid", "left")
        .groupBy("sample_id")
        .agg(F.sum(WEIGHT_COLUMN).alias("total_weight"), *share_exprs)
    )


def find_dominant_clusters(
    abundance: DataFrame, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Return each sample's most abundant clusters whose cumulative share is below ``coverage``."""
    ranked = add_cumulative_shares(abundance, ["sample_id"], "sseqid", WEIGHT_COLUMN)
    return filter_by_coverage(ranked, "share", coverage).selectExpr(
        "sample_id",
        "sseqid",
        "rank AS cluster_rank",
        f"{WEIGHT_COLUMN} AS abundance",
        "share AS cumulative_share",
    )


def compute_prevalence(abundance: DataFrame) -> DataFrame:
    """Return each cluster's sample count, prevalence, total and median abundance, and top sample.

    The exact median is safe here because a cluster has at most one value per sample.
    """
    total_samples = abundance.agg(count_distinct("sample_id")).scalar()
    return abundance.groupBy("sseqid").agg(
        count("*").alias("n_samples"),
        (count("*") / total_samples).alias("prevalence"),
        F.sum(WEIGHT_COLUMN).alias("total_abundance"),
        median(WEIGHT_COLUMN).alias("median_abundance"),
        F.min(struct(-round_weight(WEIGHT_COLUMN), "sample_id"))["sample_id"].alias(
            "top_sample"
        ),
    )


def compute_composition_similarity(abundance: DataFrame) -> DataFrame:
    """Return the Bray-Curtis similarity of relative abundances for samples that share a cluster."""
    relative_abundance = abundance.join(
        compute_sample_totals(abundance), "sample_id"
    ).selectExpr(
        "sample_id AS name",
        "sseqid AS feature",
        f"{WEIGHT_COLUMN} / total_weight AS value",
    )
    return compute_overlaps(relative_abundance).toDF(
        "sample_a", "sample_b", "n_shared", "similarity"
    )
