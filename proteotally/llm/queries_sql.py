"""DuckDB reference SQL that computes the expected results of corpus queries in tests."""

ARCHIVED_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
               payload_bytes >= 1000 AND page_id < last_id AS is_revisit
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, last_id, NULL) AS refers_to
    FROM payloads"""
