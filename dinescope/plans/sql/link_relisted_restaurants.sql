WITH RECURSIVE listings AS (
    SELECT DISTINCT
        listing_id,
        nullif(lower(regexp_replace(name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), '')
            AS name,
        nullif(phone, '') AS phone,
        nullif(address, '') AS address,
        nullif(location, '') AS location
    FROM raw_listings
    WHERE listing_id IS NOT NULL
),
links AS (
    SELECT a.listing_id AS one, b.listing_id AS other
    FROM listings a JOIN listings b USING (name, phone)
    UNION
    SELECT a.listing_id, b.listing_id
    FROM listings a JOIN listings b USING (name, address, location)
),
reachable AS (
    SELECT listing_id, listing_id AS reached FROM listings
    UNION
    SELECT listing_id, other FROM reachable JOIN links ON one = reached
)
SELECT listing_id, min(reached) AS outlet_id, count(DISTINCT reached) AS outlet_listings
FROM reachable
GROUP BY listing_id
