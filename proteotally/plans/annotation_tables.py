"""Idempotent loading of the identifier mapping and the taxonomy into catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from proteotally.operators.annotation import (
    validate_accessions,
    explode_cluster_terms,
    parse_mapping,
)
from proteotally.operators.taxonomy import build_lineages
from proteotally.schemas import MAPPING_FIELDS
from proteotally.sources.catalog import NamedTables
from proteotally.sources.filesystem import list_files
from proteotally.sources.store import StepCheckpointLog, compute_fingerprint
from proteotally.sources.text_files import read_lines, split_fields
from proteotally.workspace import release_materialized, materialize

MAPPING_TABLE = "protein_mapping"
TERMS_TABLE = "cluster_terms"
LINEAGE_TABLE = "taxon_lineages"


def fingerprint_input(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a file at ``path`` changes."""
    return compute_fingerprint(*(file.version for file in list_files(spark, path)))


def read_mapping_file(spark: SparkSession, path: str, trim: bool = True) -> DataFrame:
    """Read and parse the mapping from its headerless 22-column TSV.

    Gzip files are not splittable, so the lines are repartitioned before parsing. Hash partitioning
    is used because round-robin would make Spark sort the whole file in the single read task first.
    """
    lines = read_lines(spark, list_files(spark, path)).hint("rebalance", "line")
    return parse_mapping(split_fields(lines, MAPPING_FIELDS), trim)


def load_mapping(
    catalog: NamedTables, path: str, if_exists: str = "skip", trim: bool = True
) -> DataFrame:
    """Validate the mapping's accessions, then publish it with ``go`` as an array column."""
    if if_exists == "skip" and catalog.attach(MAPPING_TABLE):
        return catalog.read(MAPPING_TABLE)
    mapping = materialize(read_mapping_file(catalog.spark, path, trim))
    validate_accessions(mapping)
    published_df = catalog.publish(MAPPING_TABLE, mapping, if_exists)
    release_materialized(mapping)
    return published_df


def refresh_mapping(
    catalog: NamedTables, checkpoints: StepCheckpointLog, path: str, trim: bool = True
) -> str:
    """Load the mapping unless it is already up to date, and return its fingerprint."""
    fingerprint = compute_fingerprint(fingerprint_input(catalog.spark, path), trim)
    checkpoints.run(
        MAPPING_TABLE, fingerprint, lambda: load_mapping(catalog, path, "replace", trim)
    )
    return fingerprint


def load_cluster_terms(
    catalog: NamedTables, path: str, if_exists: str = "skip"
) -> DataFrame:
    """Publish one ``sseqid, go`` row per term occurrence in the mapping file."""
    terms = explode_cluster_terms(read_mapping_file(catalog.spark, path))
    return catalog.publish(TERMS_TABLE, terms, if_exists)


def load_lineages(
    catalog: NamedTables, lineage_df: DataFrame, if_exists: str = "skip"
) -> DataFrame:
    """Publish each taxon's lineage as an ordered array of IDs."""
    return catalog.publish(LINEAGE_TABLE, build_lineages(lineage_df), if_exists)
