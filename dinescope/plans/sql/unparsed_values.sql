WITH raw_values AS (
    SELECT
        column_name,
        raw_value,
        count(*) AS listings,
        regexp_replace(
            replace(raw_value, CASE column_name WHEN 'rate' THEN '/5' ELSE ',' END, ''),
            '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'
        ) AS digits
    FROM raw_listings
    UNPIVOT (raw_value FOR column_name IN (rate, approx_cost, online_order, book_table))
    GROUP BY ALL
)
SELECT column_name, raw_value, listings
FROM raw_values
WHERE CASE
    WHEN column_name IN ('online_order', 'book_table') THEN raw_value NOT IN ('Yes', 'No')
    ELSE NOT regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        OR isfinite(TRY_CAST(digits AS double)) IS NOT TRUE
END
