WITH counts AS (
    SELECT section, item, count(*) AS n
    FROM (
        SELECT
            rate,
            approx_cost,
            rest_type,
            location,
            regexp_replace(split_part(cuisines, ',', 1), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
                AS primary_cuisine
        FROM raw_listings
    ) UNPIVOT INCLUDE NULLS (item FOR section IN (COLUMNS(*)))
    WHERE item IS NOT NULL OR section IN ('rate', 'approx_cost', 'rest_type')
    GROUP BY ALL
),
types AS (
    SELECT
        column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'bigint' END
            AS column_type
    FROM (DESCRIBE raw_listings)
),
nulls AS (
    SELECT item, n, n * 1000 / (SELECT count(*) FROM raw_listings) AS per_mille
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM raw_listings)
    UNPIVOT (n FOR item IN (COLUMNS(*)))
    WHERE n > 0
)
SELECT section, item, n, NULL::double AS pct, NULL::varchar AS column_type
FROM counts
QUALIFY section IN ('rest_type', 'location')
    OR row_number() OVER (PARTITION BY section ORDER BY n DESC, item NULLS LAST)
        <= CASE section WHEN 'approx_cost' THEN 15 ELSE 20 END
UNION ALL SELECT 'shape', 'rows', count(*), NULL, NULL FROM raw_listings
UNION ALL SELECT 'shape', 'columns', count(*), NULL, NULL FROM types
UNION ALL SELECT 'types', column_name, NULL, NULL, column_type FROM types
UNION ALL SELECT 'nulls', item, n, round_even(per_mille, 0) / 10, NULL FROM nulls
UNION ALL
SELECT
    'duplicates',
    'rows',
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_listings)),
    NULL,
    NULL
FROM raw_listings
