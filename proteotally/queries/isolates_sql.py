"""DuckDB SQL equivalents of the queries in :mod:`proteotally.queries.isolates`."""

from proteotally.queries.study_sql import (
    FEATURE_WEIGHTS_CTE,
    ISOLATE_WEIGHTS_CTE,
    CLUSTER_MEMBERS_CTE,
    RANKED_FEATURES_CTE,
    SAMPLE_WEIGHTS_CTE,
)

WEIGHTED_HITS = f"""
    WITH {ISOLATE_WEIGHTS_CTE}
    SELECT type, isolate, qseqid, sseqid, evalue, bitscore, perc, proportion FROM isolate_kept"""

ABUNDANCE = f"WITH {ISOLATE_WEIGHTS_CTE} SELECT * FROM isolate_abundance"

ABUNDANCE_BY_TERM = f"""
    WITH {ISOLATE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE}
    SELECT type, isolate, sseqid, go, sum_proportion
    FROM isolate_abundance JOIN member_terms USING (sseqid)"""

CLUSTER_TOTALS = f"""
    WITH {ISOLATE_WEIGHTS_CTE}
    SELECT *, sum_proportion_assembled / sum(sum_proportion_assembled) OVER () AS share_assembled,
           sum_proportion_reads / sum(sum_proportion_reads) OVER () AS share_reads
    FROM (
        SELECT sseqid, sum(sum_proportion) FILTER (type = 'assembled') AS sum_proportion_assembled,
               sum(sum_proportion) FILTER (type = 'reads') AS sum_proportion_reads
        FROM isolate_abundance GROUP BY sseqid
    )"""


def _build_annotation_totals_sql(feature_col: str, mapping_table: str) -> str:
    return f"""
    WITH {ISOLATE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE},
    links AS (
        SELECT sseqid, {feature_col}, row_number() OVER (PARTITION BY sseqid, {feature_col}) = 1 AS is_first
        FROM {mapping_table}
    )
    SELECT {feature_col},
           sum(sum_proportion) FILTER (type = 'assembled') AS sum_proportion_assembled,
           sum(sum_proportion) FILTER (type = 'reads') AS sum_proportion_reads,
           sum(sum_proportion) FILTER (type = 'assembled' AND is_first) AS distinct_assembled,
           sum(sum_proportion) FILTER (type = 'reads' AND is_first) AS distinct_reads
    FROM isolate_abundance JOIN links USING (sseqid) GROUP BY {feature_col}"""


TERM_TOTALS = _build_annotation_totals_sql("go", "member_terms")

FAMILY_TOTALS = _build_annotation_totals_sql("uniref50", "members")

GRAND_TOTALS = f"""
    WITH {RANKED_FEATURES_CTE}
    SELECT level, type, count(*) AS n_features, sum(sum_proportion) AS total
    FROM feature_totals GROUP BY ALL"""

CUMULATIVE_DISTRIBUTIONS = f"WITH {RANKED_FEATURES_CTE} SELECT * FROM distributions"

COVERAGE_RANKS = f"""
    WITH {RANKED_FEATURES_CTE}
    SELECT level, type, "percent",
           min(feature_rank) FILTER (round(cumulative_sum_perc, 9) >= "percent" / 100)
               AS first_rank,
           count(*) AS n_features, sum(sum_proportion) AS total
    FROM (SELECT *, unnest([95, 99]) AS "percent" FROM distributions) GROUP BY ALL"""

_PAIRS_CTE = f"""{FEATURE_WEIGHTS_CTE},
    pairs AS (
        SELECT level, isolate, feature,
               sum(sum_proportion) FILTER (type = 'assembled') AS assembled,
               sum(sum_proportion) FILTER (type = 'reads') AS reads
        FROM feature_weights WHERE level IN ('cluster', 'go') GROUP BY ALL
    ),
    cluster_logs AS (
        SELECT isolate, log10(round(reads, 6)) AS x, log10(round(assembled, 6)) AS y
        FROM pairs WHERE level = 'cluster' AND assembled IS NOT NULL AND reads IS NOT NULL
    )"""

COMPLETE_PAIRS = (
    f"WITH {_PAIRS_CTE} SELECT * FROM pairs WHERE assembled + reads IS NOT NULL"
)

PAIRS_WITH_MISSING_VALUES = f"""
    WITH {_PAIRS_CTE}
    SELECT level, coalesce(assembled, -1) AS assembled, coalesce(reads, -1) AS reads FROM pairs"""

CONCORDANCE = f"""
    WITH {_PAIRS_CTE},
    counts AS (
        SELECT isolate, count(assembled + reads) AS n_both,
               count(*) FILTER (reads IS NULL) AS n_assembled_only,
               count(*) FILTER (assembled IS NULL) AS n_reads_only,
               coalesce(sum(reads) FILTER (assembled IS NULL), 0) / sum(reads) AS unassembled_share
        FROM pairs WHERE level = 'cluster' GROUP BY isolate
    ),
    correlations AS (
        SELECT isolate, corr(x, y) AS correlation FROM cluster_logs
        GROUP BY isolate HAVING min(x) < max(x) AND min(y) < max(y)
    )
    SELECT * FROM counts LEFT JOIN correlations USING (isolate)"""

LOG_REGRESSION = f"""
    WITH {_PAIRS_CTE}
    SELECT isolate, count(*) AS n_pairs,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM cluster_logs GROUP BY isolate"""

_COMBINED_WEIGHTS_CTE = f"{ISOLATE_WEIGHTS_CTE}, {SAMPLE_WEIGHTS_CTE}"

TERM_MATCHES = f"""
    WITH {_COMBINED_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE},
    annotated AS (
        SELECT type, isolate, sseqid, go, sum(proportion) AS sum_isolate_proportion,
               count(*) AS num_of_proportion
        FROM isolate_kept JOIN member_terms USING (sseqid) GROUP BY ALL
    )
    SELECT type, isolate, sample_id, sseqid AS matching_uniref90, go, sum_isolate_proportion,
           num_of_proportion
    FROM annotated JOIN abundance USING (sseqid)"""

BEST_MATCHES = f"""
    WITH {_COMBINED_WEIGHTS_CTE}
    SELECT type, isolate, sample_id, qseqid, sseqid, sseqid_proportion_sum
    FROM isolate_kept JOIN abundance USING (sseqid)
    QUALIFY row_number() OVER (
        PARTITION BY type, isolate, sample_id
        ORDER BY round(sseqid_proportion_sum, 6) DESC, qseqid, sseqid
    ) = 1"""

MATCH_SUMMARY = f"""
    WITH {_COMBINED_WEIGHTS_CTE}
    SELECT type, isolate, count(DISTINCT sample_id) AS num_distinct_samples,
           count(DISTINCT sseqid) AS num_distinct_clusters,
           max(sseqid_proportion_sum) AS max_sample_abundance
    FROM isolate_abundance JOIN abundance USING (sseqid) GROUP BY ALL"""

CONTAINMENT = f"""
    WITH {_COMBINED_WEIGHTS_CTE},
    isolates AS (SELECT *, count(*) OVER (PARTITION BY type, isolate) AS n FROM isolate_abundance),
    samples AS (
        SELECT *, sum(sseqid_proportion_sum) OVER (PARTITION BY sample_id) AS total FROM abundance
    )
    SELECT type, isolate, sample_id, count(*) AS n_shared, count(*) / max(n) AS containment,
           sum(sseqid_proportion_sum / total) AS sample_share
    FROM isolates JOIN samples USING (sseqid) GROUP BY ALL"""
