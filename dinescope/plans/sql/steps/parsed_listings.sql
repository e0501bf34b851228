-- The raw listings with typed values, once for each set of rows that are equal after parsing.
SELECT DISTINCT
    * EXCLUDE (rate_text, cost_text, approx_cost) REPLACE (
        CASE online_order WHEN 'Yes' THEN true WHEN 'No' THEN false END AS online_order,
        CASE book_table WHEN 'Yes' THEN true WHEN 'No' THEN false END AS book_table,
        CASE
            WHEN regexp_full_match(rate_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(rate_text AS double))
            THEN TRY_CAST(rate_text AS double)
        END AS rate
    ),
    CASE
        WHEN regexp_full_match(cost_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(cost_text AS double))
        THEN TRY_CAST(cost_text AS double)
    END AS approx_cost_for_two,
    regexp_replace(split_part(cuisines, ',', 1), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
        AS primary_cuisine
FROM (
    SELECT
        *,
        regexp_replace(replace(rate, '/5', ''), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
            AS rate_text,
        regexp_replace(replace(approx_cost, ',', ''), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
            AS cost_text
    FROM raw_listings
)
