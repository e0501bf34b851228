-- One row for each distinct listing and each cuisine that it names.
-- uses: parsed_listings, missing_markers
SELECT DISTINCT listing, cuisine, primary_cuisine, rate, votes
FROM (
    SELECT
        *,
        regexp_replace(unnest(string_split(cuisines, ',')), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
            AS cuisine
    FROM (SELECT row_number() OVER () AS listing, * FROM parsed_listings)
)
WHERE cuisine NOT IN (FROM missing_markers)
