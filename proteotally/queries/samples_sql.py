"""DuckDB SQL equivalents of the queries in :mod:`proteotally.queries.samples`."""

from proteotally.queries.study_sql import (
    VALIDATED_LINES_CTE,
    SAMPLE_WEIGHTS_CTE,
    build_sample_weights_cte,
)
from proteotally.schemas import HIT_FIELDS

_HIT_COLUMNS = ", ".join(HIT_FIELDS)
_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(nullif(texts[{position}], '') AS {sql_type}) AS {name}"
    for position, (name, sql_type) in enumerate(HIT_FIELDS.items(), 1)
)

_DELIVERIES_CTE = f"""{VALIDATED_LINES_CTE},
    accepted_files AS (
        SELECT file_path, sample_id, max(modified_at) AS modified_at
        FROM checked_lines GROUP BY ALL HAVING count(fault) = 0
    ),
    delivered_hits AS (
        SELECT file_path, line_no, sample_id, {_TYPED_FIELDS}
        FROM checked_lines SEMI JOIN accepted_files USING (file_path) WHERE line != ''
    ),
    deliveries AS (
        SELECT sample_id, file_path FROM accepted_files
        QUALIFY row_number() OVER (
            PARTITION BY sample_id ORDER BY modified_at DESC, file_path DESC
        ) = 1
    )"""

INGESTED_HITS = f"""
    WITH {_DELIVERIES_CTE}
    SELECT file_path, line_no, sample_id,
           min(line_no) OVER (PARTITION BY file_path, qseqid) AS qseqid_key,
           {_HIT_COLUMNS}, length IS DISTINCT FROM -1 AS mapped
    FROM delivered_hits WHERE qseqid IS NOT NULL"""

MALFORMED_LINES = f"""
    WITH {VALIDATED_LINES_CTE}
    SELECT file_path, line_no, line, n_fields, fault, field_no
    FROM checked_lines WHERE fault IS NOT NULL"""

WEIGHTED_HITS = f"""
    WITH {SAMPLE_WEIGHTS_CTE}
    SELECT sample_id, {_HIT_COLUMNS}, perc, proportion FROM sample_kept"""

UNFILTERED_ABUNDANCE = (
    f"WITH {build_sample_weights_cte(top_x=0)} SELECT * FROM abundance"
)

INCREMENTAL_ABUNDANCE = f"""
    WITH {SAMPLE_WEIGHTS_CTE},
    landings AS (
        SELECT sample_id, epoch_us(landed_at) < epoch_us(TIMESTAMP '2024-04-01') AS is_early
        FROM sample_hits
    ),
    statuses AS (
        SELECT sample_id,
               CASE WHEN bool_and(is_early) THEN 'unchanged' WHEN bool_or(is_early) THEN 'rebuilt'
                    ELSE 'new' END AS status
        FROM landings GROUP BY ALL
    )
    SELECT * FROM abundance JOIN statuses USING (sample_id)"""

NEW_SAMPLE_ABUNDANCE = f"""
    WITH {_DELIVERIES_CTE},
    new_hits AS (
        FROM delivered_hits SEMI JOIN deliveries USING (file_path)
        ANTI JOIN sample_hits USING (sample_id)
    ),
    {build_sample_weights_cte("new_hits")}
    SELECT * FROM abundance JOIN deliveries USING (sample_id)"""

ABUNDANCE_AFTER_DELIVERIES = f"""
    WITH {_DELIVERIES_CTE},
    current_hits AS (
        FROM delivered_hits SEMI JOIN deliveries USING (file_path)
        UNION ALL BY NAME
        FROM sample_hits ANTI JOIN deliveries USING (sample_id)
    ),
    {build_sample_weights_cte("current_hits")}
    SELECT * FROM abundance LEFT JOIN deliveries USING (sample_id)"""

KEYED_READS = """
    SELECT sample_id, qseqid,
           dense_rank() OVER (PARTITION BY sample_id ORDER BY qseqid) - 1 AS qseqid_key,
           sseqid, bitscore, length IS DISTINCT FROM -1 AS mapped
    FROM sample_hits WHERE qseqid IS NOT NULL"""

READ_SUMMARIES = f"""
    WITH {SAMPLE_WEIGHTS_CTE},
    with_best AS (
        SELECT *, first(sseqid) OVER (
            PARTITION BY sample_id, qseqid ORDER BY bitscore DESC, sseqid
        ) AS best_sseqid
        FROM sample_judged
    )
    SELECT sample_id, qseqid, best AS top_score, best_sseqid,
           count(*) FILTER (is_kept) AS n_hits,
           count(DISTINCT sseqid) FILTER (is_kept) AS n_clusters,
           max(bitscore) FILTER (sseqid != best_sseqid) AS runner_up_score
    FROM with_best GROUP BY ALL"""

ALIGNMENT_REPORT_SQL = f"""
    WITH {SAMPLE_WEIGHTS_CTE},
    all_rows AS (
        SELECT sample_id, count(*) AS n_rows, count(*) FILTER (length = -1) AS n_unmapped,
               count(DISTINCT qseqid) AS n_reads
        FROM sample_hits GROUP BY ALL
    ),
    usable AS (
        SELECT *, count(DISTINCT sseqid) FILTER (is_kept) OVER (PARTITION BY sample_id, qseqid)
                      AS width
        FROM sample_judged
    )
    SELECT sample_id, n_rows, n_unmapped, n_reads, count(qseqid) AS n_usable,
           count(*) FILTER (is_kept) AS n_kept,
           count(DISTINCT sseqid) FILTER (is_kept) AS n_clusters,
           count(DISTINCT qseqid) AS n_mapped_reads,
           count(DISTINCT qseqid) FILTER (width > 1) AS n_ambiguous_reads,
           n_mapped_reads / nullif(n_reads, 0) AS mapped_share
    FROM all_rows LEFT JOIN usable USING (sample_id)
    GROUP BY sample_id, n_rows, n_unmapped, n_reads"""

THRESHOLD_SWEEP_SQL = f"""
    WITH {SAMPLE_WEIGHTS_CTE},
    swept AS (
        SELECT *, count(*) OVER (PARTITION BY sample_id, qseqid, top_x) AS n_hits
        FROM (SELECT *, unnest([0, 50, 80, 90, 95, 100]) AS top_x FROM sample_judged)
        WHERE bitscore::DECIMAL(24, 6) * 100 >= top_x * best::DECIMAL(24, 6)
    )
    SELECT sample_id, top_x, count(*) AS n_kept, count(DISTINCT sseqid) AS n_clusters,
           count(DISTINCT qseqid) AS n_reads, count(*) FILTER (n_hits = 1) AS n_single_reads
    FROM swept GROUP BY ALL"""

FANOUT_ABUNDANCE_SQL = f"""
    WITH {SAMPLE_WEIGHTS_CTE},
    fanned AS (
        SELECT sample_id, sseqid, 1 / count(*) OVER (PARTITION BY sample_id, qseqid) AS weight
        FROM sample_judged JOIN sample_kept USING (sample_id, qseqid, sseqid)
    )
    SELECT abundance.*, count(*) AS fanout_count, sum(weight) AS fanout_proportion_sum
    FROM abundance JOIN fanned USING (sample_id, sseqid) GROUP BY ALL"""

REESTIMATED_ABUNDANCE_SQL = f"""
    WITH RECURSIVE {SAMPLE_WEIGHTS_CTE},
    estimates AS (
        SELECT 0 AS step, sample_id, sseqid, sseqid_proportion_sum AS weight FROM abundance
        UNION ALL
        SELECT step + 1, sample_id, sseqid, sum(share)
        FROM (
            SELECT step, sample_id, sseqid,
                   weight / sum(weight) OVER (PARTITION BY sample_id, qseqid) AS share
            FROM estimates JOIN sample_kept USING (sample_id, sseqid) WHERE step < 10
        )
        GROUP BY ALL
    )
    SELECT sample_id, sseqid, sseqid_proportion_sum AS equal_abundance, weight AS refined_abundance
    FROM abundance JOIN estimates USING (sample_id, sseqid) WHERE step = 10"""

HEAVY_CLUSTERS_SQL = f"""
    WITH {SAMPLE_WEIGHTS_CTE}
    SELECT sseqid, sum(proportion) / sum(sum(proportion)) OVER () AS approx_share
    FROM sample_kept GROUP BY sseqid QUALIFY approx_share >= 0.002 - 1e-9"""

BREADTH_AND_DEPTH_SQL = f"""
    WITH {SAMPLE_WEIGHTS_CTE},
    placed AS (
        SELECT sample_id, sseqid, proportion, nullif(length(residues), 0)::INT AS cluster_length,
               CASE WHEN sstart::BIGINT + send + cluster_length IS NOT NULL THEN generate_series(
                   greatest(least(sstart, send), 1), least(greatest(sstart, send), cluster_length)
               ) END AS covered
        FROM sample_kept LEFT JOIN cluster_sequences USING (sseqid)
    ),
    cells AS (
        SELECT sample_id, sseqid, sum(proportion) AS abundance, cluster_length,
               list_unique(flatten(list(covered) FILTER (covered IS NOT NULL)))::INT
                   AS covered_residues,
               covered_residues / cluster_length AS breadth,
               sum(proportion * len(covered)) / cluster_length AS mean_depth
        FROM placed GROUP BY sample_id, sseqid, cluster_length
    )
    SELECT *, 1e6 * abundance / cluster_length
                  / sum(abundance / cluster_length) OVER (PARTITION BY sample_id)
                  AS copies_per_million
    FROM cells"""

RAREFACTION_SQL = f"""
    WITH {SAMPLE_WEIGHTS_CTE},
    draws AS (
        SELECT sample_id, total, depth_percent::INT AS depth_percent,
               ceil(total * depth_percent / 100)::BIGINT AS n_reads
        FROM (SELECT sample_id, count(DISTINCT qseqid) AS total FROM sample_kept GROUP BY ALL),
             range(10, 101, 10) AS depths(depth_percent)
    ),
    clusters AS (
        SELECT sample_id, count(DISTINCT qseqid) AS own FROM sample_kept GROUP BY sample_id, sseqid
    )
    SELECT sample_id, depth_percent, n_reads,
           sum(CASE WHEN total - own < n_reads THEN 1 ELSE 1 - exp(
               lgamma(total - own + 1) - lgamma(total - own - n_reads + 1)
               - lgamma(total + 1) + lgamma(total - n_reads + 1)
           ) END) AS expected_clusters
    FROM draws JOIN clusters USING (sample_id) GROUP BY ALL"""
