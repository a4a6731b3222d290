"""Look up per-sample abundance by function, clade or protein family.

Each lookup first filters the mapping to the matching clusters and materializes them, so that Spark
knows their size before it reads the abundance table. Usually they are few enough to broadcast, and
the abundance is scanned without a shuffle. A term that matches much of the mapping gets a shuffle
join. If a table is stored in slices, those that cannot contain these clusters are pruned. A lookup
by term accepts either the mapping or the stored output of ``annotation.explode_member_terms``.

If no abundance table is stored, a lookup accepts a function instead, which computes abundance from
the hits for the matching clusters only.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, trim

from proteotally.operators.annotation import (
    explode_cluster_terms,
    summarize_genes_and_taxa,
    explode_member_terms,
)
from proteotally.operators.skew import fan_out_join
from proteotally.operators.slices import prune_slices
from proteotally.operators.taxonomy import explode_ancestors, find_descendant_taxa
from proteotally.schemas import SAMPLE_ABUNDANCE_SCHEMA
from proteotally.workspace import materialize

# A table with a ``sseqid`` column, or a function returning at least its rows for given clusters.
ClusterSource = DataFrame | Callable[[DataFrame], DataFrame]

ANSWER_SUMMARY_SCHEMA = {
    "request_id": "bigint",
    "n_samples": "bigint",
    "n_clusters": "bigint",
    "total_abundance": "double",
}


def get_distinct_clusters(members: DataFrame) -> DataFrame:
    """Return the distinct clusters in the mapping rows, with ``uniref90_key`` if present."""
    return members.select(
        *sorted({"sseqid", "uniref90_key"} & {*members.columns})
    ).distinct()


def _filter_by_term(mapping: DataFrame, term: str) -> DataFrame:
    return explode_member_terms(mapping).filter(col("go") == term)


def _prune_to_clusters(source: ClusterSource, clusters: DataFrame) -> DataFrame:
    return (
        prune_slices(source, clusters)
        if isinstance(source, DataFrame)
        else source(clusters)
    )


def _join_clusters(
    abundance: ClusterSource, clusters: DataFrame, how: str = "inner"
) -> DataFrame:
    return _prune_to_clusters(abundance, clusters).join(
        clusters.drop("uniref90_key"), "sseqid", how
    )


def _get_abundance_for_members(
    abundance: ClusterSource, members: DataFrame
) -> DataFrame:
    matched_abundance = _join_clusters(
        abundance, materialize(get_distinct_clusters(members))
    )
    return matched_abundance.selectExpr(*SAMPLE_ABUNDANCE_SCHEMA, "sseqid AS uniref90")


def by_term(abundance: ClusterSource, mapping: DataFrame, term: str) -> DataFrame:
    """Return the abundance of clusters in which any member has the GO term."""
    return _get_abundance_for_members(abundance, _filter_by_term(mapping, term))


def by_family(abundance: ClusterSource, mapping: DataFrame, family: str) -> DataFrame:
    """Return the abundance of clusters in which any member belongs to the family."""
    return _get_abundance_for_members(
        abundance, mapping.filter(col("uniref50") == family)
    )


def lookup_by_term_in_clade(
    abundance: ClusterSource,
    mapping: DataFrame,
    lineages: DataFrame,
    term: str,
    taxon: int,
) -> DataFrame:
    """Return the abundance of clusters with a member that has the term and is under ``taxon``."""
    members = _filter_by_term(mapping, term).join(
        find_descendant_taxa(lineages, taxon), "ncbi_taxon", "left_semi"
    )
    return _get_abundance_for_members(abundance, members)


def lookup_by_clade(
    abundance: ClusterSource, mapping: DataFrame, lineages: DataFrame, taxon: int
) -> DataFrame:
    """Return the abundance of clusters with a member under ``taxon``, with member counts."""
    clade_taxa = find_descendant_taxa(lineages, taxon).withColumn("inside", lit(True))
    clusters = materialize(
        mapping.join(clade_taxa, "ncbi_taxon", "left")
        .groupBy(*get_distinct_clusters(mapping).columns)
        .agg(count("*").alias("n_members"), count("inside").alias("n_members_in_taxon"))
        .filter("n_members_in_taxon > 0")
    )
    matched_abundance = _join_clusters(abundance, clusters)
    return matched_abundance.select(
        *SAMPLE_ABUNDANCE_SCHEMA, "n_members", "n_members_in_taxon"
    )


def join_member_abundance(
    abundance: ClusterSource, members: DataFrame, *label_columns: str
) -> DataFrame:
    """Join each row of keyed ``members`` to its cluster's abundance, keeping ``label_columns``.

    The join key is ``uniref90_key`` if the members have it, and ``sseqid`` otherwise. The query
    fails if a key refers to different clusters on the two sides.
    """
    candidate_keys = ("uniprotkb_ac", "uniref90_key", "uniprotkb_ac_key")
    keys = [name for name in candidate_keys if name in members.columns]
    members = materialize(members.select(*label_columns, *keys, "sseqid"))
    join_key = "uniref90_key" if "uniref90_key" in keys else "sseqid"
    matched_abundance = materialize(
        _prune_to_clusters(abundance, members).join(members, join_key, "left_semi")
    )
    members = members.selectExpr(
        *dict.fromkeys([*label_columns, *keys, join_key]), "sseqid AS meant"
    )
    joined = fan_out_join(members, matched_abundance, join_key, ["uniprotkb_ac_key"])
    validation_expr = "IF(sseqid = meant, sseqid, raise_error('the keys are from different dictionaries'))"
    return joined.withColumn("sseqid", expr(validation_expr)).select(
        *label_columns, *SAMPLE_ABUNDANCE_SCHEMA, *keys
    )


def members_by_term(
    keyed_abundance: ClusterSource, keyed_mapping: DataFrame, term: str
) -> DataFrame:
    """Return each cluster's abundance once per member with the term, using integer-keyed tables."""
    return join_member_abundance(keyed_abundance, _filter_by_term(keyed_mapping, term))


def members_by_family(
    abundance: ClusterSource, keyed_mapping: DataFrame, family: str
) -> DataFrame:
    """Return each cluster's abundance once per member in the family, with the member's key."""
    members = keyed_mapping.filter(col("uniref50") == family)
    return join_member_abundance(abundance, members).drop("uniref90_key")


def lookup_family_hits(
    weighted_hits: ClusterSource, mapping: DataFrame, family: str
) -> DataFrame:
    """Return weighted hits on a family's clusters, with each cluster's genes and taxon count."""
    clusters = materialize(
        get_distinct_clusters(mapping.filter(col("uniref50") == family))
    )
    hit_columns = [
        "sample_id",
        "qseqid",
        "sseqid",
        "pident",
        "sstart",
        "send",
        "bitscore",
        "proportion",
    ]
    cluster_summaries = materialize(
        summarize_genes_and_taxa(mapping.join(clusters, "sseqid", "left_semi"))
    )
    return _join_clusters(weighted_hits, cluster_summaries).select(
        *hit_columns, "gene_ids", "n_taxa"
    )


def find_missed_without_trimming(
    abundance: DataFrame, untrimmed_mapping: DataFrame
) -> DataFrame:
    """Report the clusters and abundance each GO term's lookup misses if terms are not trimmed.

    The mapping file has a space after each ``;``. Without trimming, a term only matches the members
    that list it first.
    """
    cluster_terms = (
        explode_cluster_terms(untrimmed_mapping)
        .filter("trim(go) != ''")
        .groupBy("sseqid", trim("go").alias("term"))
        .agg(expr("every(go != trim(go)) AS is_missed"))
    )
    weights = abundance.groupBy("sseqid").agg(
        F.sum("sseqid_proportion_sum").alias("weight")
    )
    return (
        cluster_terms.join(weights, "sseqid")
        .groupBy(col("term").alias("go"))
        .agg(
            expr("count(*) AS n_clusters"),
            expr("count_if(is_missed) AS n_missed_clusters"),
            expr("sum(weight) AS total_abundance"),
            expr("sum(IF(is_missed, weight, 0)) AS missed_abundance"),
        )
    )


def match_requests_to_clusters(
    mapping: DataFrame, lineages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per request ``(request_id, go, taxon or null)`` and matching cluster.

    Members are exploded to the requested terms and clades that they satisfy, then equi-joined to
    the requests. The cost therefore scales with the matches, not with members times requests.
    """
    distinct_requests = requests.select("request_id", "go", "taxon").distinct()
    clades = explode_ancestors(lineages).join(distinct_requests, "taxon", "left_semi")
    cluster_columns = get_distinct_clusters(mapping).columns
    members = (
        explode_member_terms(mapping)
        .selectExpr(*cluster_columns, "ncbi_taxon", "go AS term")
        .join(requests.selectExpr("go AS term"), "term", "left_semi")
        .join(clades, "ncbi_taxon", "left")
    )
    candidates = members.selectExpr(
        "term", "explode(array_distinct(array(taxon, NULL))) AS clade", *cluster_columns
    ).distinct()
    matched = distinct_requests.join(candidates, expr("go = term AND taxon <=> clade"))
    return matched.select("request_id", *cluster_columns)


def answer_requests(
    abundance: ClusterSource,
    mapping: DataFrame,
    lineages: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Run a batch of lookups in one pass over each table, labelling the results by request."""
    clusters = materialize(match_requests_to_clusters(mapping, lineages, requests))
    matched_abundance = materialize(
        _join_clusters(abundance, clusters, "left_semi").select(
            *SAMPLE_ABUNDANCE_SCHEMA
        )
    )
    answers = fan_out_join(clusters, matched_abundance, "sseqid", ["request_id"])
    return answers.select("request_id", *SAMPLE_ABUNDANCE_SCHEMA)


def summarize_answers(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's sample count, cluster count and total abundance; zeros if unmatched."""
    summaries = answers.groupBy("request_id").agg(
        count_distinct("sample_id").alias("n_samples"),
        count_distinct("sseqid").alias("n_clusters"),
        F.sum("sseqid_proportion_sum").alias("total_abundance"),
    )
    return (
        requests.select("request_id")
        .distinct()
        .join(summaries, "request_id", "left")
        .fillna(0)
    )
