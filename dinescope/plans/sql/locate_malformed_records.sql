WITH files AS (
    SELECT DISTINCT
        file_id,
        file_name,
        regexp_extract_all(
            regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''),
            '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*\n?'
        ) AS lines
    FROM listing_files
),
lines AS (
    SELECT
        *,
        length(line) - length(replace(line, chr(10), '')) AS breaks,
        1 + sum(breaks) OVER (PARTITION BY file_id ORDER BY place) - breaks AS line_number,
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,\n]*)', 1) AS fields
    FROM (
        SELECT file_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM files
    )
),
records AS (
    SELECT
        *,
        row_number() OVER in_file - 1 AS record_number,
        first(len(fields)) OVER in_file AS width,
        regexp_full_match(fields[-1], '"(?:[^"]|"")*') AS is_open
    FROM lines
    WHERE NOT regexp_full_match(line, '(\r?\n)?')
    WINDOW in_file AS (PARTITION BY file_id ORDER BY place)
)
SELECT
    file_id,
    file_name,
    record_number,
    line_number::bigint AS line_number,
    CASE WHEN is_open THEN 'open_quote' ELSE 'long_record' END AS fault,
    CASE WHEN NOT is_open THEN width::int END AS expected_fields,
    CASE WHEN NOT is_open THEN len(fields)::int END AS found_fields
FROM records
WHERE is_open OR len(fields) > width
