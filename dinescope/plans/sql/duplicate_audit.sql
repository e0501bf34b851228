-- uses: parsed_listings
WITH visible AS (
    SELECT DISTINCT * EXCLUDE (phone, dish_liked, reviews_list, menu_item) FROM parsed_listings
),
counts AS (
    SELECT
        (SELECT count(*) FROM raw_listings) AS raw_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_listings)) AS distinct_rows,
        (SELECT count(*) FROM parsed_listings) AS cleaned_rows,
        (SELECT count(*) FROM visible) AS visible_rows
)
SELECT
    raw_rows,
    raw_rows - distinct_rows AS raw_duplicates,
    cleaned_rows,
    distinct_rows - cleaned_rows AS merged_by_parsing,
    cleaned_rows - visible_rows AS lookalikes_kept,
    (SELECT count(listing_id) FROM (SELECT listing_id FROM visible GROUP BY 1 HAVING count(*) > 1))
        AS conflicting_listings
FROM counts
