"""Queries for isolate abundance, assembly-vs-reads comparison and isolate-to-sample matching."""

from pyspark.sql import DataFrame, SparkSession

from proteotally.functions.scores import DEFAULT_TOP_X
from proteotally.operators import associations, comparison, matching, sketches
from proteotally.operators.annotation import annotate_with_terms, explode_cluster_terms
from proteotally.operators.mixtures import fit_isolate_mixtures
from proteotally.operators.presence import predict_assembly_presence
from proteotally.operators.weighting import isolate_abundance
from proteotally.queries.study import Study, resolve_output_dir
from proteotally.schemas import (
    ASSEMBLED,
    ISOLATE_KEYS,
    ISOLATE_ABUNDANCE_SCHEMA,
    ISOLATE_GO_ABUNDANCE_SCHEMA,
    WEIGHTED_ISOLATE_HITS_SCHEMA,
    ColumnTypes,
)
from proteotally.sources.store import PartitionedStore
from proteotally.workspace import materialize


def _store(
    study: Study, df: DataFrame, columns: ColumnTypes, output: str | None
) -> DataFrame:
    """Overwrite the study's ``type=SOURCE/isolate=NAME`` partitions and read the store back."""
    store = PartitionedStore(
        study.spark, resolve_output_dir(study.spark, output), ISOLATE_KEYS, columns
    )
    store.replace(df, study.isolate_hits())
    return store.read()


def isolate_weighted_hits_store(
    spark: SparkSession,
    data_dir: str,
    top_x: float = DEFAULT_TOP_X,
    output: str | None = None,
) -> DataFrame:
    """Write the near-best hits and their weights for each assembled protein and read strand."""
    study = Study(spark, data_dir, top_x)
    return _store(
        study, study.weighted_isolate_hits(), WEIGHTED_ISOLATE_HITS_SCHEMA, output
    )


def isolate_abundance_store(
    spark: SparkSession,
    data_dir: str,
    top_x: float = DEFAULT_TOP_X,
    output: str | None = None,
) -> DataFrame:
    """Write cluster abundance, partitioned by source and isolate."""
    study = Study(spark, data_dir, top_x)
    return _store(study, study.isolate_abundance(), ISOLATE_ABUNDANCE_SCHEMA, output)


def isolate_go_annotation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write isolate abundance with one row per GO term occurrence among each cluster's members."""
    study = Study(spark, data_dir)
    abundance = materialize(study.isolate_abundance())
    annotated = annotate_with_terms(abundance, explode_cluster_terms(study.mapping()))
    return _store(study, annotated, ISOLATE_GO_ABUNDANCE_SCHEMA, output)


def isolate_go_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GO term enrichment in each isolate's clusters, with adjusted p-values."""
    study = Study(spark, data_dir)
    return associations.compute_term_enrichment(
        study.isolate_abundance(), study.mapping()
    )


def cluster_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's total abundance, with separate columns for assemblies and reads."""
    return comparison.cluster_totals(Study(spark, data_dir).isolate_abundance())


def go_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each GO term's abundance by source, counted per member protein and per cluster."""
    study = Study(spark, data_dir)
    return comparison.compute_annotation_totals(
        study.isolate_abundance(), study.mapping(), "go"
    )


def family_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each family's abundance by source, counted per member protein and per cluster."""
    study = Study(spark, data_dir)
    return comparison.compute_annotation_totals(
        study.isolate_abundance(), study.mapping(), "family"
    )


def source_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each source's weight at cluster, term and family level to show member join fan-out."""
    study = Study(spark, data_dir)
    totals = comparison.compute_feature_totals(
        study.isolate_abundance(), study.mapping()
    )
    return comparison.compute_grand_totals(totals)


def cumulative_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clusters, terms and families by weight within each source, with cumulative shares."""
    study = Study(spark, data_dir)
    totals = comparison.compute_feature_totals(
        study.isolate_abundance(), study.mapping()
    )
    return comparison.compute_cumulative_distributions(totals)


def coverage_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many clusters, terms or families cover 95% and 99% of each source's abundance."""
    return comparison.find_coverage_ranks(cumulative_distributions(spark, data_dir))


def source_pairs_complete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each isolate's assembled and read abundance for features present in both sources."""
    study = Study(spark, data_dir)
    pairs = comparison.complete_pairs(
        comparison.build_source_pairs(
            materialize(study.isolate_abundance()), study.mapping()
        )
    )
    return study.save(pairs, output, by=["level"])


def source_pairs_with_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all pairs of assembled and read abundance, filling missing values with -1."""
    study = Study(spark, data_dir)
    pairs = comparison.marked_pairs(
        comparison.build_source_pairs(
            materialize(study.isolate_abundance()), study.mapping()
        )
    )
    return study.save(pairs, output, by=["level"])


def source_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read-assembly concordance per isolate to detect contamination and sample swaps."""
    return comparison.compute_concordance(Study(spark, data_dir).isolate_abundance())


def reads_to_assembled_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of assembled abundance on read abundance for each isolate."""
    return comparison.fit_log_regression(Study(spark, data_dir).isolate_abundance())


def assembly_presence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a cluster hit by reads is in a held-out isolate's assembly."""
    return predict_assembly_presence(Study(spark, data_dir).weighted_isolate_hits())


def approx_abundance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate abundance percentiles per source to help choose noise thresholds."""
    return sketches.estimate_abundance_quantiles(
        Study(spark, data_dir).isolate_abundance()
    )


def _stage_match_inputs(study: Study) -> tuple[DataFrame, DataFrame]:
    clusters = matching.aggregate_isolate_clusters(study.weighted_isolate_hits())
    return materialize(clusters), materialize(study.sample_abundance())


def isolate_sample_go_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each isolate's clusters to the samples that contain them, annotated with GO terms."""
    study = Study(spark, data_dir)
    matches = matching.term_matches(
        *_stage_match_inputs(study), study.mapping(), by_isolate=True
    )
    return study.save(matches, output, by=ISOLATE_KEYS)


def isolate_best_match_per_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top-ranked match for each isolate-sample pair that shares a cluster."""
    study = Study(spark, data_dir)
    matches = matching.best_matches(*_stage_match_inputs(study))
    return study.save(matches.hint("rebalance", *ISOLATE_KEYS), output, by=ISOLATE_KEYS)


def isolate_match_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the occurrence of each isolate's clusters across samples."""
    study = Study(spark, data_dir)
    return study.save(matching.summarize_matches(*_stage_match_inputs(study)), output)


def isolate_presence_in_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute containment: the fraction of each isolate's clusters present in each sample."""
    return matching.compute_containment(*_stage_match_inputs(Study(spark, data_dir)))


def isolate_mixture_in_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each isolate's share of each sample, splitting shared clusters between isolates."""
    study = Study(spark, data_dir)
    profiles = isolate_abundance(
        study.isolate_hits().filter(f"type = '{ASSEMBLED}'"), study.top_x
    )
    return fit_isolate_mixtures(
        materialize(study.sample_abundance()), materialize(profiles)
    )
