"""DuckDB SQL equivalents of the queries in :mod:`proteotally.queries.profiles`."""

from proteotally.queries.study_sql import CLUSTER_MEMBERS_CTE, SAMPLE_WEIGHTS_CTE

_SHARES_CTE = f"""{SAMPLE_WEIGHTS_CTE},
    shares AS (
        SELECT sample_id, sseqid, sseqid_proportion_sum AS weight,
               weight / sum(weight) OVER (PARTITION BY sample_id) AS share
        FROM abundance
    )"""

TERM_PROFILE = f"""
    WITH {_SHARES_CTE}, {CLUSTER_MEMBERS_CTE}
    SELECT sample_id, go, count(*) AS n_clusters, sum(weight) AS abundance,
           sum(share) AS relative_abundance
    FROM shares JOIN (SELECT DISTINCT sseqid, go FROM member_terms) USING (sseqid) GROUP BY ALL"""

FAMILY_PROFILE = f"""
    WITH {_SHARES_CTE}, {CLUSTER_MEMBERS_CTE}
    SELECT sample_id, uniref50, count(*) AS n_clusters, sum(weight) AS abundance,
           sum(share) AS relative_abundance
    FROM shares JOIN (SELECT DISTINCT sseqid, uniref50 FROM members) USING (sseqid)
    WHERE uniref50 IS NOT NULL GROUP BY ALL"""

TAXON_PROFILE = f"""
    WITH {_SHARES_CTE}, {CLUSTER_MEMBERS_CTE},
    ancestry AS (
        SELECT DISTINCT sseqid, uniprotkb_ac, lineage_taxid AS taxon
        FROM members JOIN lineage_rows ON taxid = ncbi_taxon WHERE lineage_taxid IS NOT NULL
    ),
    placed AS (SELECT sseqid, count(DISTINCT uniprotkb_ac) AS n_placed FROM ancestry GROUP BY ALL),
    clades AS (SELECT sseqid, taxon, count(*) AS n_under FROM ancestry GROUP BY ALL)
    SELECT sample_id, taxon, count(*) AS n_clusters, sum(weight) AS abundance,
           coalesce(sum(weight) FILTER (n_under = n_placed), 0) AS exclusive_abundance
    FROM shares JOIN clades USING (sseqid) JOIN placed USING (sseqid) GROUP BY ALL"""

ANNOTATED_SHARES = f"""
    WITH {_SHARES_CTE}, {CLUSTER_MEMBERS_CTE},
    flagged AS (
        SELECT *, sseqid IN (SELECT sseqid FROM members) AS in_mapping,
               sseqid IN (SELECT sseqid FROM member_terms) AS with_go,
               sseqid IN (SELECT sseqid FROM members WHERE uniref50 IS NOT NULL) AS with_family,
               sseqid IN (SELECT sseqid FROM members JOIN lineage_rows ON taxid = ncbi_taxon)
                   AS with_lineage
        FROM shares
    )
    SELECT sample_id, sum(weight) AS total_weight,
           coalesce(sum(share) FILTER (in_mapping), 0) AS share_in_mapping,
           coalesce(sum(share) FILTER (with_go), 0) AS share_with_go,
           coalesce(sum(share) FILTER (with_family), 0) AS share_with_family,
           coalesce(sum(share) FILTER (with_lineage), 0) AS share_with_lineage
    FROM flagged GROUP BY sample_id"""

DOMINANT_CLUSTERS = f"""
    WITH {_SHARES_CTE}
    SELECT sample_id, sseqid, row_number() OVER so_far - 1 AS cluster_rank, weight AS abundance,
           sum(share) OVER so_far AS cumulative_share
    FROM shares
    WINDOW so_far AS (PARTITION BY sample_id ORDER BY round(weight, 6) DESC, sseqid)
    QUALIFY round(cumulative_share, 9) < 0.95"""

PREVALENCE = f"""
    WITH {_SHARES_CTE}
    SELECT sseqid, count(*) AS n_samples,
           count(*) / (SELECT count(DISTINCT sample_id) FROM shares) AS prevalence,
           sum(weight) AS total_abundance, median(weight) AS median_abundance,
           first(sample_id ORDER BY round(weight, 6) DESC, sample_id) AS top_sample
    FROM shares GROUP BY sseqid"""

COMPOSITION_SIMILARITY = f"""
    WITH {_SHARES_CTE}
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_shared,
           sum(least(a.share, b.share)) AS similarity
    FROM shares a JOIN shares b ON a.sseqid = b.sseqid AND a.sample_id < b.sample_id GROUP BY ALL"""

COABUNDANT_TERMS = f"""
    WITH {SAMPLE_WEIGHTS_CTE},
    profile AS ({TERM_PROFILE}),
    samples AS (SELECT DISTINCT sample_id FROM abundance),
    terms AS (
        SELECT go FROM profile GROUP BY go HAVING 5 * count(*) >= (SELECT count(*) FROM samples)
    ),
    grid AS (
        SELECT sample_id, go, relative_abundance IS NOT NULL AS present,
               round(coalesce(relative_abundance, 0), 9) AS value
        FROM samples CROSS JOIN terms LEFT JOIN profile USING (sample_id, go)
    ),
    ranks AS (
        SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS place
        FROM grid WINDOW by_value AS (PARTITION BY go ORDER BY value)
        QUALIFY count(DISTINCT value) OVER (PARTITION BY go) > 1
    )
    SELECT a.go AS go_a, b.go AS go_b, count(*) FILTER (a.present AND b.present) AS n_shared,
           corr(a.place, b.place) AS correlation
    FROM ranks a JOIN ranks b ON a.sample_id = b.sample_id AND a.go < b.go
    GROUP BY 1, 2 HAVING abs(round(correlation, 9)) >= 0.6"""
