-- uses: inspected_files
SELECT
    file_id,
    file_name,
    file_id < max(file_id) OVER (PARTITION BY file_name) AS superseded,
    status,
    CASE WHEN status = 'ok' THEN len(records) END AS records,
    CASE WHEN status = 'ok' THEN len([1 FOR r IN f.records IF len(r) < len(header)]) END
        AS short_records
FROM inspected_files f
