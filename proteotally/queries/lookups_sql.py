"""DuckDB SQL equivalents of the queries in :mod:`proteotally.queries.lookups`."""

from proteotally.queries.lookups import DEFAULT_FAMILY, DEFAULT_TAXON, DEFAULT_TERM
from proteotally.queries.study_sql import (
    LOOKUP_RESULTS_CTE,
    CLUSTER_MEMBERS_CTE,
    SAMPLE_WEIGHTS_CTE,
)

_IN_CLADE_PREDICATE = f"ncbi_taxon IN (SELECT taxid FROM lineage_rows WHERE lineage_taxid = {DEFAULT_TAXON})"

_KEYS_CTE = f"""{SAMPLE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE},
    member_keys AS (
        SELECT uniprotkb_ac, row_number() OVER (ORDER BY uniprotkb_ac) - 1 AS uniprotkb_ac_key
        FROM members
    )"""

LINEAGES = """
    SELECT taxid AS ncbi_taxon,
           string_agg(coalesce(lineage_taxid::VARCHAR, 'null'), ','
                      ORDER BY i, lineage_taxid NULLS LAST) AS lineage,
           count(*)::INT AS n_ancestors
    FROM lineage_rows GROUP BY ALL"""

COMMON_ANCESTORS = f"""
    WITH {CLUSTER_MEMBERS_CTE},
    ancestry AS (
        SELECT sseqid, uniprotkb_ac, lineage_taxid, i
        FROM members JOIN lineage_rows ON taxid = ncbi_taxon WHERE lineage_taxid IS NOT NULL
    ),
    clusters AS (
        SELECT sseqid, count(*) AS n_members,
               count(*) FILTER (uniprotkb_ac IN (SELECT uniprotkb_ac FROM ancestry)) AS n_placed
        FROM members WHERE sseqid IS NOT NULL GROUP BY sseqid
    ),
    clades AS (
        SELECT sseqid, lineage_taxid, count(DISTINCT uniprotkb_ac) AS n_placed, max(i) AS depth
        FROM ancestry GROUP BY ALL
    )
    SELECT clusters.*, first(lineage_taxid ORDER BY depth DESC, lineage_taxid) AS common_taxon
    FROM clusters LEFT JOIN clades USING (sseqid, n_placed) GROUP BY ALL"""

ABUNDANCE_OF_TERM = f"""
    WITH {SAMPLE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE}
    SELECT *, sseqid AS uniref90 FROM abundance
    WHERE sseqid IN (SELECT sseqid FROM member_terms WHERE go = '{DEFAULT_TERM}')"""

ABUNDANCE_OF_TERM_IN_CLADE = f"""
    WITH {SAMPLE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE}
    SELECT *, sseqid AS uniref90 FROM abundance
    WHERE sseqid IN (SELECT sseqid FROM member_terms WHERE go = '{DEFAULT_TERM}' AND {_IN_CLADE_PREDICATE})"""

ABUNDANCE_OF_CLADE = f"""
    WITH {SAMPLE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE}
    SELECT abundance.*, count(*) AS n_members, count(*) FILTER (is_inside) AS n_members_in_taxon
    FROM abundance JOIN (SELECT sseqid, {_IN_CLADE_PREDICATE} AS is_inside FROM members) USING (sseqid)
    GROUP BY ALL HAVING n_members_in_taxon > 0"""

KEY_DICTIONARY = f"""
    WITH {_KEYS_CTE}
    SELECT 'member' AS kind, uniprotkb_ac AS identifier, uniprotkb_ac_key AS int_key
    FROM member_keys
    UNION ALL
    SELECT 'cluster', sseqid, row_number() OVER (ORDER BY sseqid) - 1
    FROM (SELECT sseqid FROM members UNION SELECT sseqid FROM abundance)
    WHERE sseqid IS NOT NULL"""

MEMBER_ABUNDANCE_OF_TERM = f"""
    WITH {_KEYS_CTE},
    cluster_keys AS (
        SELECT DISTINCT sseqid, dense_rank() OVER (ORDER BY sseqid) - 1 AS uniref90_key
        FROM members WHERE sseqid IS NOT NULL
    ),
    carriers AS (SELECT DISTINCT uniprotkb_ac, sseqid FROM member_terms WHERE go = '{DEFAULT_TERM}')
    SELECT abundance.*, uniprotkb_ac, uniref90_key, uniprotkb_ac_key
    FROM abundance JOIN carriers USING (sseqid)
    JOIN cluster_keys USING (sseqid) JOIN member_keys USING (uniprotkb_ac)"""

MEMBER_ABUNDANCE_OF_FAMILY = f"""
    WITH {_KEYS_CTE}
    SELECT abundance.*, uniprotkb_ac, uniprotkb_ac_key
    FROM abundance JOIN members USING (sseqid) JOIN member_keys USING (uniprotkb_ac)
    WHERE uniref50 = '{DEFAULT_FAMILY}'"""

HITS_OF_FAMILY = f"""
    WITH {SAMPLE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE},
    genes AS (
        SELECT *, trim(unnest(string_split(coalesce(geneid, ''), ';')), ' ') AS gene FROM members
    ),
    clusters AS (
        SELECT sseqid,
               coalesce(string_agg(DISTINCT gene, ';' ORDER BY gene) FILTER (gene != ''), '')
                   AS gene_ids,
               count(DISTINCT ncbi_taxon) AS n_taxa
        FROM genes GROUP BY sseqid HAVING bool_or(uniref50 = '{DEFAULT_FAMILY}')
    )
    SELECT sample_id, qseqid, sseqid, pident, sstart, send, bitscore, proportion, gene_ids, n_taxa
    FROM sample_kept JOIN clusters USING (sseqid)"""

MISSED_WITHOUT_TRIMMING = f"""
    WITH {SAMPLE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE},
    untrimmed AS (
        SELECT DISTINCT sseqid, unnest(string_split(go, ';')) AS go, 1 AS hit FROM members
    )
    SELECT go, count(DISTINCT sseqid) AS n_clusters,
           count(DISTINCT sseqid) FILTER (hit IS NULL) AS n_missed_clusters,
           sum(sseqid_proportion_sum) AS total_abundance,
           coalesce(sum(sseqid_proportion_sum) FILTER (hit IS NULL), 0) AS missed_abundance
    FROM (SELECT DISTINCT sseqid, go FROM member_terms) LEFT JOIN untrimmed USING (sseqid, go)
    JOIN abundance USING (sseqid) GROUP BY go"""

REQUEST_ANSWERS = f"WITH {LOOKUP_RESULTS_CTE} SELECT * FROM answers"

CLADE_FUNCTIONS = f"""
    WITH {SAMPLE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE}
    SELECT go, count(DISTINCT sseqid) AS n_clusters, count(DISTINCT sample_id) AS n_samples,
           sum(sseqid_proportion_sum) AS total_abundance
    FROM abundance
    JOIN (SELECT DISTINCT sseqid, go FROM member_terms WHERE {_IN_CLADE_PREDICATE}) USING (sseqid)
    GROUP BY go"""
