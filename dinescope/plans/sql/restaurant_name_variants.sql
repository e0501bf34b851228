WITH spellings AS (
    SELECT
        name,
        trim(regexp_replace(lower(nfc_normalize(name)), '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' ')
            AS folded_name,
        count(*) AS n
    FROM raw_listings
    GROUP BY name
)
SELECT
    folded_name,
    count(*) AS spellings,
    sum(n)::bigint AS listings,
    first(name ORDER BY n DESC, name) AS preferred_name
FROM spellings
WHERE folded_name != ''
GROUP BY folded_name
HAVING count(*) >= 2
