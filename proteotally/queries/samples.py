"""Queries for sample hit ingestion, weighting and abundance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit, some, to_timestamp, when

from proteotally.functions.scores import DEFAULT_TOP_X
from proteotally.operators import ambiguity, depth, hit_reports, sketches
from proteotally.operators.keys import encode_reads
from proteotally.operators.weighting import flag_mapped
from proteotally.plans.sample_database import abundance_folders, load_abundance_folders
from proteotally.plans.sample_store import (
    AbundanceStore,
    ingest_deliveries,
    quarantine_bad_lines,
)
from proteotally.queries.study import Study, resolve_output_dir
from proteotally.schemas import SAMPLE, WEIGHTED_SAMPLE_HITS_SCHEMA
from proteotally.sources.catalog import NamedTables
from proteotally.sources.store import PartitionedStore
from proteotally.sources.tables import read_table
from proteotally.workspace import materialize


def sample_hits_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest typed hits from all valid incoming files, adding a read key and a mapped flag."""
    lines = read_table(spark, data_dir, "incoming_hit_lines")
    return ingest_deliveries(lines, resolve_output_dir(spark, output))


def sample_hit_line_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed incoming lines with their location and error type for later repair."""
    study = Study(spark, data_dir)
    lines = study.table("incoming_hit_lines")
    version = output and study.version()
    return quarantine_bad_lines(lines, resolve_output_dir(spark, output), version)


def sample_weighted_hits_store(
    spark: SparkSession,
    data_dir: str,
    top_x: float = DEFAULT_TOP_X,
    output: str | None = None,
) -> DataFrame:
    """Write each read's weighted near-best hits, partitioned by sample and sorted by cluster."""
    study = Study(spark, data_dir, top_x)
    store = PartitionedStore(
        spark, resolve_output_dir(spark, output), SAMPLE, WEIGHTED_SAMPLE_HITS_SCHEMA
    )
    store.replace(
        study.weighted_sample_hits(), study.table("sample_hits"), sort_by=["sseqid"]
    )
    return store.read()


def sample_abundance_table_load(
    spark: SparkSession,
    data_dir: str,
    if_exists: str = "fail",
    output: str | None = None,
) -> DataFrame:
    """Write per-sample abundance partitions with no score threshold and load them as one table."""
    output = resolve_output_dir(spark, output)
    study = Study(spark, data_dir, top_x=0)
    abundance_store = abundance_folders(spark, f"{output}/abundance")
    abundance_store.replace(
        study.sample_abundance().withColumnRenamed("sample_id", "sample"),
        study.table("sample_hits").selectExpr("sample_id AS sample"),
    )
    return load_abundance_folders(
        NamedTables(spark, f"{output}/tables"), abundance_store.root, if_exists
    )


def sample_abundance_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run_at: str = "2024-04-01T00:00:00Z",
    output: str | None = None,
) -> DataFrame:
    """Build abundance from hits that landed before ``first_run_at``, then refresh incrementally.

    A sample's ``status`` is ``unchanged`` if all its rows were in the initial load, ``new`` if none
    were, and ``rebuilt`` otherwise. Interrupting or rerunning the job does not affect the status.
    """
    hits = read_table(spark, data_dir, "sample_hits")
    in_initial_load = col("landed_at") < to_timestamp(lit(first_run_at))
    store = AbundanceStore(spark, resolve_output_dir(spark, output))
    if not store.ledger.finished:
        store.refresh(hits.filter(in_initial_load))
    store.refresh(hits)
    status = when(every(in_initial_load), "unchanged").when(
        some(in_initial_load), "rebuilt"
    )
    statuses = hits.groupBy("sample_id").agg(status.otherwise("new").alias("status"))
    return (
        store.abundance.read()
        .drop("file_path")
        .join(materialize(statuses), "sample_id")
    )


def _get_or_create_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> AbundanceStore:
    """Return the abundance store, initializing it from the study's sample hits if it is new."""
    store = AbundanceStore(spark, resolve_output_dir(spark, output))
    if not store.ledger.finished:
        store.refresh(read_table(spark, data_dir, "sample_hits"))
    return store


def new_samples_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the incoming samples that are not yet in the study and return their abundance."""
    store = _get_or_create_store(spark, data_dir, output)
    return store.add_new_samples(read_table(spark, data_dir, "incoming_hit_lines"))


def redelivered_samples_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming samples, fully replacing existing ones, and return all stored abundance."""
    store = _get_or_create_store(spark, data_dir, output)
    store.apply_deliveries(read_table(spark, data_dir, "incoming_hit_lines"))
    return store.abundance.read()


def read_key_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a dense, deterministic integer read key to each hit, numbered within its sample."""
    encoded_hits = encode_reads(flag_mapped(read_table(spark, data_dir, "sample_hits")))
    return encoded_hits.select(
        "sample_id", "qseqid", "qseqid_key", "sseqid", "bitscore", "mapped"
    )


def read_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each read's best score and cluster, near-best hit counts and runner-up score."""
    return hit_reports.summarize_reads(read_table(spark, data_dir, "sample_hits"))


def sample_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sample's mapping rate and read ambiguity to help identify low-quality samples."""
    return hit_reports.alignment_report(read_table(spark, data_dir, "sample_hits"))


def top_x_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained hits, clusters and reads per sample at six thresholds to tune ``top_x``."""
    return hit_reports.threshold_sweep(read_table(spark, data_dir, "sample_hits"))


def pair_fanout_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abundance with and without read-cluster join fan-out to reconcile old databases."""
    return hit_reports.fanout_abundance(read_table(spark, data_dir, "sample_hits"))


def read_weight_reestimation(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Re-estimate abundance by shifting ambiguous reads' weight to the best-supported clusters."""
    return ambiguity.reestimate_abundance(
        Study(spark, data_dir).weighted_sample_hits(), iterations
    )


def ambiguous_cluster_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clusters that reads cannot distinguish, so their abundance need not be split."""
    return ambiguity.indistinguishable_groups(
        read_table(spark, data_dir, "sample_hits")
    )


def approx_sample_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reads and clusters, per sample and study-wide."""
    return sketches.estimate_richness(read_table(spark, data_dir, "sample_hits"))


def approx_heavy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clusters that account for at least 0.2% of the study's total abundance."""
    heavy_hitters = sketches.find_heavy_hitters(
        Study(spark, data_dir).weighted_sample_hits()
    )
    return heavy_hitters.withColumnRenamed("share", "approx_share")


def cluster_breadth_and_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage breadth, depth and length-normalized abundance per sample and protein."""
    study = Study(spark, data_dir)
    return depth.compute_breadth_and_depth(
        study.weighted_sample_hits(), study.table("cluster_sequences")
    )


def sample_rarefaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's rarefaction curve (clusters vs. reads) to assess sequencing depth."""
    return depth.compute_rarefaction(Study(spark, data_dir).weighted_sample_hits())
