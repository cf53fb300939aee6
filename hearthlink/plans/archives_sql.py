"""DuckDB equivalent of ``archive_revisions``, the only ``archives`` job that opens no archives."""

ARCHIVE_REVISIONS = """
SELECT archive_id, upper(archive_name) AS archive_name,
       (row_number() OVER copies)::INTEGER AS copy_no,
       octet_length(zip_bytes) AS n_bytes,
       CASE WHEN copy_no = 1 THEN 'first'
            WHEN zip_bytes = lag(zip_bytes) OVER copies THEN 'same'
            ELSE 'changed' END AS revision,
       lead(archive_id) OVER copies IS NULL AS is_current
FROM landed_archives
WINDOW copies AS (PARTITION BY upper(archive_name) ORDER BY landed_at, archive_id)
QUALIFY copy_no > 1 OR NOT is_current"""
