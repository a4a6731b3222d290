"""DuckDB SQL equivalents of the :mod:`proteotally.queries.sequences` queries expressible in SQL."""

from proteotally.queries.study_sql import FASTQ_RECORDS_CTE

MATE_CHECKS_SQL = f"""
    WITH {FASTQ_RECORDS_CTE},
    valid AS (
        SELECT *, regexp_replace(seq_id, '/[12]$', '') AS id FROM fastq_records WHERE is_valid
    ),
    paired AS (
        SELECT isolate, count(DISTINCT record_no) AS n
        FROM valid a JOIN valid b USING (isolate, record_no, id)
        WHERE a.mate = 1 AND b.mate = 2 GROUP BY isolate
    )
    SELECT isolate, count(*) FILTER (mate = 1) AS records_1,
           count(*) FILTER (mate = 2) AS records_2,
           count(*) FILTER (NOT is_valid) AS n_invalid, coalesce(max(n), 0) AS n_paired,
           n_paired = records_1 AND n_paired = records_2 AS is_complete
    FROM fastq_records LEFT JOIN paired USING (isolate) GROUP BY isolate"""

SEED_COUNTS_SQL = """
    WITH words AS (
        SELECT DISTINCT sseqid, upper(word) AS word
        FROM cluster_sequences,
             unnest([residues[i : i + 7] FOR i IN range(1, length(residues) - 6)]) AS cut(word)
        WHERE regexp_full_match(word, '[ARNDCQEGHILKMFPSTWYVarndcqeghilkmfpstwyv]+')
    ),
    shared AS (SELECT sseqid, count(*) OVER (PARTITION BY word) AS n_subjects FROM words)
    SELECT sseqid, length(residues) AS n_residues,
           count(*) FILTER (n_subjects <= 100) AS n_seeds,
           count(*) FILTER (n_subjects = 1) AS n_unique,
           (SELECT sum(length(residues)) FROM cluster_sequences)::BIGINT AS total_residues
    FROM cluster_sequences LEFT JOIN shared USING (sseqid)
    GROUP BY sseqid, residues"""
