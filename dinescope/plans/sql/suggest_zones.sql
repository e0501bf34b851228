-- DuckDB measures edits in bytes, so the characters of each pair are first renamed to single bytes.
WITH unmapped AS (
    SELECT location, count(*) AS listings
    FROM raw_listings
    ANTI JOIN zone_lookup USING (location)
    WHERE location IS NOT NULL
    GROUP BY location
),
pairs AS (
    SELECT
        u.location,
        z.location AS suggested_location,
        z.zone AS suggested_zone,
        lower(regexp_replace(u.location, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS a,
        lower(regexp_replace(z.location, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS b
    FROM unmapped u, zone_lookup z
),
measured AS (
    SELECT
        *,
        levenshtein(
            array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all(a, '(?s).')], ''),
            array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all(b, '(?s).')], '')
        )::int AS distance
    FROM (
        SELECT *, list_distinct(regexp_extract_all(a || b, '(?s).')) AS letters
        FROM pairs
        WHERE abs(length(a) - length(b)) <= 2 AND levenshtein(a, b) <= 8
    )
)
SELECT u.location, listings, suggested_location, suggested_zone, distance
FROM unmapped u
LEFT JOIN measured m ON m.location = u.location AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY u.location ORDER BY distance, suggested_location) = 1
