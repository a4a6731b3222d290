"""DuckDB common table expressions (CTEs) shared by most analyses."""


def _build_weighting_ctes(
    prefix: str, hits_sql: str, group_keys: str, top_x: int = 90
) -> str:
    return f"""
    {prefix}_judged AS (
        SELECT *, max(bitscore) OVER (PARTITION BY {group_keys}, qseqid) AS best,
               bitscore::DECIMAL(24, 6) * 100 >= {top_x} * best::DECIMAL(24, 6) AS is_kept
        FROM ({hits_sql})
        WHERE qseqid IS NOT NULL AND sseqid IS NOT NULL AND bitscore > 0
    ),
    {prefix}_kept AS (
        SELECT *, 100 * bitscore / best AS perc,
               1 / count(*) OVER (PARTITION BY {group_keys}, qseqid) AS proportion
        FROM {prefix}_judged WHERE is_kept
    )"""


def build_sample_weights_cte(hits_table: str = "sample_hits", top_x: int = 90) -> str:
    """Build the ``sample_judged``, ``sample_kept`` and ``abundance`` CTEs over ``hits_table``."""
    mapped_hits_sql = f"SELECT * FROM {hits_table} WHERE length IS DISTINCT FROM -1"
    return f"""{_build_weighting_ctes("sample", mapped_hits_sql, "sample_id", top_x)},
    abundance AS (
        SELECT sample_id, sseqid, count(*) AS sseqid_count, sum(proportion) AS sseqid_proportion_sum
        FROM sample_kept GROUP BY ALL
    )"""


SAMPLE_WEIGHTS_CTE = build_sample_weights_cte()

ISOLATE_HITS_UNION_SQL = """
    SELECT 'assembled' AS type, isolate, string_split(qseqid, '|')[1] AS query_isolate,
           qseqid, sseqid, evalue, bitscore
    FROM assembled_hits
    UNION ALL
    SELECT 'reads', isolate, isolate, qseqid || coalesce(qstrand, ''), sseqid, evalue, bitscore
    FROM read_hits"""

ISOLATE_WEIGHTS_CTE = f"""{_build_weighting_ctes("isolate", ISOLATE_HITS_UNION_SQL, "type, isolate")},
    isolate_abundance AS (
        SELECT type, isolate, sseqid, sum(proportion) AS sum_proportion
        FROM isolate_kept GROUP BY ALL
    )"""

CLUSTER_MEMBERS_CTE = """
    members AS (SELECT *, uniref90 AS sseqid FROM id_mapping),
    member_terms AS (
        SELECT uniprotkb_ac, sseqid, ncbi_taxon, trim(piece, ' ') AS go
        FROM (SELECT *, unnest(string_split(go, ';')) AS piece FROM members)
        WHERE trim(piece, ' ') != ''
    )"""

FEATURE_WEIGHTS_CTE = f"""{ISOLATE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE},
    feature_weights AS (
        SELECT 'cluster' AS level, type, isolate, sseqid AS feature, sum_proportion
        FROM isolate_abundance
        UNION ALL
        SELECT 'family', type, isolate, uniref50, sum_proportion
        FROM isolate_abundance JOIN members USING (sseqid)
        UNION ALL
        SELECT 'go', type, isolate, go, sum_proportion
        FROM isolate_abundance JOIN member_terms USING (sseqid)
    )"""

RANKED_FEATURES_CTE = f"""{FEATURE_WEIGHTS_CTE},
    feature_totals AS (
        SELECT level, type, feature, sum(sum_proportion) AS sum_proportion
        FROM feature_weights GROUP BY ALL
    ),
    distributions AS (
        SELECT *, row_number() OVER so_far - 1 AS feature_rank,
               sum(sum_proportion) OVER so_far AS cumulative_sum,
               cumulative_sum / sum(sum_proportion) OVER (PARTITION BY level, type)
                   AS cumulative_sum_perc
        FROM feature_totals
        WINDOW so_far AS (
            PARTITION BY level, type ORDER BY round(sum_proportion, 6) DESC, feature NULLS LAST
        )
    )"""

LOOKUP_RESULTS_CTE = f"""{SAMPLE_WEIGHTS_CTE}, {CLUSTER_MEMBERS_CTE},
    answering AS (
        SELECT DISTINCT request_id, sseqid
        FROM lookup_requests JOIN member_terms USING (go)
        WHERE taxon IS NULL
           OR EXISTS (FROM lineage_rows WHERE taxid = ncbi_taxon AND lineage_taxid = taxon)
    ),
    answers AS (SELECT request_id, abundance.* FROM answering JOIN abundance USING (sseqid))"""

VALIDATED_LINES_CTE = r"""
    split_lines AS (
        SELECT *, string_split(line, chr(9)) AS fields, len(fields)::INT AS n_fields,
               string_split(string_split(file_path, '/')[-1], '.')[1] AS sample_id
        FROM incoming_hit_lines
    ),
    line_fields AS (
        SELECT file_path, line_no, n_fields, unnest(fields) AS text,
               generate_subscripts(fields, 1)::INT AS field_no
        FROM split_lines WHERE n_fields IN (3, 12)
    ),
    field_faults AS (
        SELECT file_path, line_no, field_no,
               CASE WHEN field_no BETWEEN 4 AND 10 THEN 'bad_integer' ELSE 'bad_double' END AS fault
        FROM line_fields
        WHERE field_no > 2 AND text != '' AND NOT coalesce(
            CASE WHEN field_no BETWEEN 4 AND 10
                 THEN regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS INT) IS NOT NULL
                 ELSE regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                      AND isfinite(TRY_CAST(text AS DOUBLE))
            END, false)
        QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY field_no) = 1
    ),
    checked_lines AS (
        SELECT split_lines.*, field_no,
               CASE WHEN line != '' AND n_fields NOT IN (3, 12) THEN 'field_count' ELSE fault END
                   AS fault,
               CASE WHEN n_fields = 3 THEN list_resize(fields[:2], 11, '') || [fields[3]]
                    ELSE fields END AS texts
        FROM split_lines LEFT JOIN field_faults USING (file_path, line_no)
    )"""

FASTQ_RECORDS_CTE = r"""
    fastq_parts AS (
        SELECT file_name, (line_no + 3) // 4 AS record_no, list(line ORDER BY line_no) AS lines
        FROM fastq_lines GROUP BY ALL
    ),
    fastq_records AS (
        SELECT file_name, record_no,
               regexp_extract(file_name, '^[^._]*') AS isolate,
               regexp_extract(file_name, '(\d)\.fastq', 1)::INT AS mate,
               regexp_extract(lines[1][2:], '^[^[:space:]]*') AS seq_id,
               lines[1][2:] AS header, lines[2] AS bases,
               len(lines) = 4 AND starts_with(lines[1], '@') AND starts_with(lines[3], '+')
                   AND length(lines[2]) = length(lines[4]) AS is_valid
        FROM fastq_parts
    )"""
