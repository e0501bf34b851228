-- Each delivery split into its header and records, with the verdict on it.
WITH raw_lines AS (
    SELECT DISTINCT
        file_id,
        file_name,
        [
            regexp_extract_all(
                ',' || regexp_replace(line, '\r?\n$', ''), ',((?:"(?:[^"]|"")*"?)?[^,\n]*)', 1
            )
            FOR line IN regexp_extract_all(
                regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''),
                '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*\n?'
            )
            IF NOT regexp_full_match(line, '(\r?\n)?')
        ] AS fields
    FROM listing_files
),
unquoted AS (
    SELECT
        *,
        [
            [
                CASE
                    WHEN field LIKE '"%'
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                        || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                    ELSE field
                END
                FOR field IN line
            ]
            FOR line IN fields
        ] AS lines
    FROM raw_lines
)
SELECT
    file_id,
    file_name,
    lines[1] AS header,
    lines[2:] AS records,
    CASE
        WHEN len(lines) = 0 THEN 'empty'
        WHEN regexp_full_match(fields[-1][-1], '"(?:[^"]|"")*') THEN 'open_quote'
        WHEN NOT list_has_all(lines[1], [
            'name', 'online_order', 'book_table', 'rate', 'votes', 'location', 'rest_type',
            'cuisines', 'approx_cost(for two people)'
        ]) THEN 'missing_column'
        WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'long_record'
        ELSE 'ok'
    END AS status
FROM unquoted
