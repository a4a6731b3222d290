"""Build taxon lineages and map protein clusters to the clades that contain their members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, expr, sort_array


def build_lineages(lineage_rows: DataFrame) -> DataFrame:
    """Collect each ``ncbi_taxon``'s ancestors, exactly as listed, into a root-first ``lineage``.

    Ancestors at the same depth are ordered by ID, nulls last.
    """
    ancestors = expr("collect_list(struct(i, lineage_taxid IS NULL, lineage_taxid))")
    return lineage_rows.groupBy(col("taxid").alias("ncbi_taxon")).agg(
        sort_array(ancestors)["lineage_taxid"].alias("lineage")
    )


def find_descendant_taxa(lineages: DataFrame, taxon: int) -> DataFrame:
    """Return the taxa whose lineage contains ``taxon``.

    ``taxon`` itself is included only if it appears in its own lineage.
    """
    return lineages.filter(array_contains("lineage", taxon)).select("ncbi_taxon")


def explode_ancestors(lineages: DataFrame) -> DataFrame:
    """Return one row per ``ncbi_taxon`` and distinct non-null ancestor ``taxon``."""
    return lineages.selectExpr(
        "ncbi_taxon", "explode(array_distinct(array_compact(lineage))) AS taxon"
    )


def _count_members_by_taxon(mapping: DataFrame) -> DataFrame:
    cluster_members = mapping.filter("sseqid IS NOT NULL")
    return cluster_members.groupBy("sseqid", "ncbi_taxon").agg(
        count("*").alias("members")
    )


def _count_placed_members(member_counts: DataFrame, ancestors: DataFrame) -> DataFrame:
    taxa_with_lineage = ancestors.selectExpr(
        "ncbi_taxon", "true AS is_placed"
    ).distinct()
    return (
        member_counts.join(taxa_with_lineage, "ncbi_taxon", "left")
        .groupBy("sseqid")
        .agg(
            expr("sum(members) AS n_members"),
            expr("sum(IF(is_placed, members, 0)) AS n_placed"),
        )
    )


def compute_cluster_clades(mapping: DataFrame, lineages: DataFrame) -> DataFrame:
    """Return one row per cluster and ancestor ``taxon`` of any of its members.

    ``is_exclusive`` is true if all members with a known lineage descend from that taxon.
    """
    member_counts = _count_members_by_taxon(mapping)
    ancestors = explode_ancestors(lineages)
    return (
        member_counts.join(ancestors, "ncbi_taxon")
        .groupBy("sseqid", "taxon")
        .agg(F.sum("members").alias("n_under"))
        .join(_count_placed_members(member_counts, ancestors), "sseqid")
        .selectExpr("sseqid", "taxon", "n_under = n_placed AS is_exclusive")
    )


def find_lowest_common_ancestors(
    mapping: DataFrame, lineage_rows: DataFrame
) -> DataFrame:
    """Return each cluster's deepest ancestor shared by all members with a known lineage.

    An ancestor's depth is its maximum position ``i`` in those members' lineages. Ties are broken
    by the smallest ID.
    """
    member_counts = _count_members_by_taxon(mapping)
    ancestors = (
        lineage_rows.filter("lineage_taxid IS NOT NULL")
        .groupBy(col("taxid").alias("ncbi_taxon"), col("lineage_taxid").alias("taxon"))
        .agg(F.max("i").cast("bigint").alias("depth"))
    )
    # A common ancestor, if one exists, has the highest member count, so only check the top one.
    lca_candidates = (
        member_counts.join(ancestors, "ncbi_taxon")
        .groupBy("sseqid", "taxon")
        .agg(F.sum("members").alias("n_under"), F.max("depth").alias("depth"))
        .groupBy("sseqid")
        .agg(
            expr("min_by(taxon, struct(-n_under, -depth, taxon)) AS taxon"),
            F.max("n_under").alias("n_under"),
        )
    )
    return (
        _count_placed_members(member_counts, ancestors)
        .join(lca_candidates, "sseqid", "left")
        .selectExpr(
            "sseqid",
            "n_members",
            "n_placed",
            "IF(n_under = n_placed, taxon, NULL) AS common_taxon",
        )
    )
