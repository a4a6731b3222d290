"""Queries for sample abundance lookups and the annotation tables they depend on."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from proteotally.operators import lookups
from proteotally.operators.annotation import parse_mapping
from proteotally.operators.keys import key_dictionary, number_members, with_keys
from proteotally.operators.taxonomy import find_lowest_common_ancestors
from proteotally.plans.annotation_tables import MAPPING_TABLE, load_lineages
from proteotally.plans.sample_database import gather_abundance, publish_keyed_tables
from proteotally.queries.study import Study, resolve_output_dir
from proteotally.session import in_background
from proteotally.sources.catalog import NamedTables
from proteotally.sources.tables import export_tsv
from proteotally.workspace import materialize

# Default lookup parameters.
DEFAULT_TERM = "GO:9025017"
DEFAULT_TAXON = 7363722
DEFAULT_FAMILY = "UniRef50_ZZG1W8W4S"

CLADE_FUNCTIONS_SQL = """
    WITH clade_terms AS (
        SELECT DISTINCT sseqid, explode(go) AS go
        FROM protein_mapping JOIN taxon_lineages USING (ncbi_taxon)
        WHERE array_contains(lineage, :taxon)
    ),
    weights AS (
        SELECT sseqid, sum(sseqid_proportion_sum) AS weight FROM protein_abundance GROUP BY sseqid
    ),
    by_cluster AS (
        SELECT go, count(*) AS n_clusters, sum(weight) AS total_abundance
        FROM weights JOIN clade_terms USING (sseqid)
        GROUP BY go
    ),
    by_sample AS (
        SELECT go, count(DISTINCT sample_id) AS n_samples
        -- A cluster with many samples and many terms is joined in parts.
        FROM (SELECT *, pmod(xxhash64(sample_id), 8) AS part FROM protein_abundance)
        JOIN (SELECT *, explode(sequence(0L, 7L)) AS part FROM clade_terms) USING (sseqid, part)
        GROUP BY go
    )
    SELECT go, n_clusters, n_samples, total_abundance FROM by_cluster JOIN by_sample USING (go)
"""


def taxon_lineages_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each taxon's ordered lineage and return it as a comma-separated string."""
    catalog = NamedTables(spark, resolve_output_dir(spark, output))
    lineages = load_lineages(
        catalog, Study(spark, data_dir).table("lineage_rows"), "replace"
    )
    return lineages.selectExpr(
        "ncbi_taxon",
        "array_join(CAST(lineage AS array<string>), ',', 'null') AS lineage",
        "size(lineage) AS n_ancestors",
    )


def cluster_common_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest common ancestor of each cluster's members, for assigning taxa to hits."""
    study = Study(spark, data_dir)
    return find_lowest_common_ancestors(study.mapping(), study.table("lineage_rows"))


def abundance_by_go(
    spark: SparkSession,
    data_dir: str,
    term: str = DEFAULT_TERM,
    output: str | None = None,
) -> DataFrame:
    """Return per-sample abundance of the clusters annotated with a GO term."""
    study = Study(spark, data_dir)
    result = lookups.by_term(study.abundance_of, study.mapping(), term)
    return study.save(result, output, term)


def abundance_by_go_taxon(
    spark: SparkSession,
    data_dir: str,
    term: str = DEFAULT_TERM,
    taxon: int = DEFAULT_TAXON,
    output: str | None = None,
) -> DataFrame:
    """Return per-sample abundance of the clusters annotated with a GO term within a clade."""
    study = Study(spark, data_dir)
    result = lookups.lookup_by_term_in_clade(
        study.abundance_of, study.mapping(), study.lineages(), term, taxon
    )
    return study.save(result, output, term, taxon)


def abundance_by_taxon(
    spark: SparkSession, data_dir: str, taxon: int = DEFAULT_TAXON
) -> DataFrame:
    """Return per-sample abundance and clade specificity of the clusters with members in a clade."""
    study = Study(spark, data_dir)
    return lookups.lookup_by_clade(
        study.abundance_of, study.mapping(), study.lineages(), taxon
    )


def mapping_key_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mapping and abundance tables with integer surrogate keys; return the key dictionary."""
    study = Study(spark, data_dir)
    catalog = NamedTables(spark, resolve_output_dir(spark, output))
    return publish_keyed_tables(
        catalog, materialize(study.sample_abundance()), study.mapping()
    )


def abundance_by_go_keyed(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Look up a GO term in the integer-keyed tables, with one row per sample and annotated member.

    As in a full database build, clusters in the mapping are assigned keys first. No other cluster
    can match, so weights are computed only for reads that hit a cluster with an annotated member.
    """
    study = Study(spark, data_dir)
    mapping = study.mapping()
    dictionary = materialize(key_dictionary(mapping))

    def compute_keyed_abundance(clusters: DataFrame) -> DataFrame:
        return with_keys(materialize(study.abundance_of(clusters)), dictionary)

    return lookups.members_by_term(
        compute_keyed_abundance, with_keys(mapping, dictionary), term
    )


def abundance_by_family_export(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    output: str | None = None,
) -> DataFrame:
    """Export one family's abundance as TSV, with one row per sample and member protein."""
    study = Study(spark, data_dir)
    mapping = study.mapping().select("uniprotkb_ac", "sseqid", "uniref50")
    with in_background(spark, partial(number_members, mapping)) as members_future:
        abundance = study.abundance_of(mapping.filter(mapping.uniref50 == family))
    result = lookups.members_by_family(abundance, members_future.result(), family)
    return export_tsv(
        result, resolve_output_dir(spark, output), output and study.version(family)
    )


def family_hit_drilldown(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Return the alignments contributing to a family's abundance, with gene IDs and taxon counts."""
    study = Study(spark, data_dir)
    return lookups.lookup_family_hits(study.sample_hits_on, study.mapping(), family)


def untrimmed_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each term lookup misses without whitespace trimming, to reconcile old results."""
    study = Study(spark, data_dir)
    untrimmed_mapping = parse_mapping(study.table("id_mapping"), trim=False)
    return lookups.find_missed_without_trimming(
        study.sample_abundance(), untrimmed_mapping
    )


def lookup_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all logged GO term and clade lookup requests in a single batch."""
    study = Study(spark, data_dir)
    results = lookups.answer_requests(
        study.sample_abundance(),
        study.mapping(),
        study.lineages(),
        study.table("lookup_requests"),
    )
    return study.save(results, output)


def parameterized_sql_query(
    spark: SparkSession,
    data_dir: str,
    taxon: int = DEFAULT_TAXON,
    output: str | None = None,
) -> DataFrame:
    """Publish the three lookup tables and run a parameterized SQL query for a clade's GO terms."""
    study = Study(spark, data_dir)
    catalog = NamedTables(spark, resolve_output_dir(spark, output))
    gather_abundance(catalog, study.sample_abundance(), "skip")
    catalog.publish(MAPPING_TABLE, study.mapping(), "skip")
    load_lineages(catalog, study.table("lineage_rows"), "skip")
    return catalog.sql(CLADE_FUNCTIONS_SQL, {"taxon": taxon})
