"""Queries for per-sample abundance profiles and cross-sample comparisons."""

from pyspark.sql import DataFrame, SparkSession

from proteotally.operators import associations, ordination, profiles, sketches
from proteotally.queries.study import Study
from proteotally.workspace import materialize


def sample_go_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-sample abundance profile for all GO terms."""
    study = Study(spark, data_dir)
    return profiles.build_term_profile(
        materialize(study.sample_abundance()), study.mapping()
    )


def sample_family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-sample abundance profile for all families."""
    study = Study(spark, data_dir)
    return profiles.build_family_profile(
        materialize(study.sample_abundance()), study.mapping()
    )


def sample_taxon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each sample's abundance to every clade in the taxonomy."""
    study = Study(spark, data_dir)
    abundance = materialize(study.sample_abundance())
    return profiles.build_taxon_profile(abundance, study.mapping(), study.lineages())


def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each sample's abundance with GO term, family and lineage annotations."""
    study = Study(spark, data_dir)
    return profiles.compute_annotated_shares(
        study.sample_abundance(), study.mapping(), study.lineages()
    )


def sample_dominant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters that account for most of each sample's abundance."""
    return profiles.find_dominant_clusters(Study(spark, data_dir).sample_abundance())


def cluster_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's prevalence and abundance to distinguish core from rare clusters."""
    return profiles.compute_prevalence(
        materialize(Study(spark, data_dir).sample_abundance())
    )


def sample_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bray-Curtis similarity of every pair of samples that share a cluster."""
    return profiles.compute_composition_similarity(
        materialize(Study(spark, data_dir).sample_abundance())
    )


def approx_similar_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose cluster overlap suggests replicates, swaps or cross-contamination."""
    return sketches.find_similar_samples(
        materialize(Study(spark, data_dir).sample_abundance())
    )


def sample_go_ordination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project samples onto the first three principal components of their GO term profiles."""
    study = Study(spark, data_dir)
    return ordination.compute_principal_components(
        materialize(study.sample_abundance()), study.mapping()
    )


def sample_community_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group samples into four community types based on their GO term profiles."""
    study = Study(spark, data_dir)
    return ordination.assign_community_types(
        materialize(study.sample_abundance()), study.mapping()
    )


def go_coabundance_network(
    spark: SparkSession,
    data_dir: str,
    min_prevalence: float = 0.2,
    min_correlation: float = 0.6,
) -> DataFrame:
    """Find GO term pairs whose abundances are positively or negatively correlated across samples."""
    study = Study(spark, data_dir)
    abundance = materialize(study.sample_abundance())
    n_samples = abundance.select("sample_id").distinct().count()
    profile = profiles.build_term_profile(abundance, study.mapping())
    return associations.find_coabundant_terms(
        profile, n_samples, min_prevalence, min_correlation
    )
