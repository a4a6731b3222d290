"""Parse the identifier mapping and derive annotations for each protein cluster.

Cluster sizes range from one member protein to very many. The ``count_cluster_*`` functions
pre-aggregate members to one row per cluster and annotation, so a join with abundance can multiply
by a count instead of fanning out to one row per member.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    sort_array,
)

from proteotally.functions.text import split_list
from proteotally.operators.skew import fan_out_join
from proteotally.schemas import ISOLATE_KEYS, ISOLATE_GO_ABUNDANCE_SCHEMA


def parse_mapping(raw_mapping: DataFrame, trim: bool = True) -> DataFrame:
    """Return one row per member protein, with its cluster as ``sseqid`` and ``go`` as an array."""
    renamed = raw_mapping.withColumnRenamed("uniref90", "sseqid")
    return renamed.withColumn("go", split_list("go", trim))


def validate_accessions(mapping: DataFrame) -> None:
    """Raise ``ValueError`` if any accession is null or duplicated."""
    invalid_row = (
        mapping.groupBy("uniprotkb_ac")
        .count()
        .filter("count > 1 OR uniprotkb_ac IS NULL")
        .first()
    )
    if invalid_row and invalid_row["uniprotkb_ac"] is None:
        raise ValueError(f"{invalid_row['count']} mapping rows have no accession")
    if invalid_row:
        raise ValueError(
            f"accession {invalid_row['uniprotkb_ac']!r} occurs {invalid_row['count']} times"
        )


def explode_cluster_terms(mapping: DataFrame) -> DataFrame:
    """Return one ``sseqid, go`` row per occurrence of a term in a member, keeping duplicates."""
    return mapping.select("sseqid", explode("go").alias("go"))


def explode_member_terms(mapping: DataFrame) -> DataFrame:
    """Return one row per member and distinct term. Already exploded input is returned unchanged."""
    if dict(mapping.dtypes)["go"] == "string":
        return mapping
    return mapping.withColumn("go", explode(array_distinct("go")))


def count_cluster_terms(mapping: DataFrame) -> DataFrame:
    """Count each GO term's occurrences across a cluster's members, as ``n_members``."""
    return (
        explode_cluster_terms(mapping)
        .groupBy("sseqid", "go")
        .agg(count("*").alias("n_members"))
    )


def count_cluster_families(mapping: DataFrame) -> DataFrame:
    """Count the members per cluster and family, including null families."""
    return mapping.groupBy("sseqid", "uniref50").agg(count("*").alias("n_members"))


def annotate_with_terms(
    abundance: DataFrame, terms: DataFrame, distinct: bool = False
) -> DataFrame:
    """Join isolate abundance to :func:`explode_cluster_terms` rows, repeating the full value on each.

    With ``distinct``, a cluster appears once per term regardless of how many members have it.
    """
    cluster_terms = terms.distinct() if distinct else terms
    return fan_out_join(abundance, cluster_terms, "sseqid", ISOLATE_KEYS).select(
        *ISOLATE_GO_ABUNDANCE_SCHEMA
    )


def summarize_genes_and_taxa(mapping: DataFrame) -> DataFrame:
    """Return each cluster's distinct gene ids as a sorted, delimited string, and its taxon count."""
    genes = (
        mapping.select("sseqid", explode_outer(split_list("geneid")).alias("gene"))
        .groupBy("sseqid")
        .agg(array_join(sort_array(collect_set("gene")), ";").alias("gene_ids"))
    )
    taxa = mapping.groupBy("sseqid").agg(count_distinct("ncbi_taxon").alias("n_taxa"))
    return genes.join(taxa, "sseqid")
