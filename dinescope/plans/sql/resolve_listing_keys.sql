-- uses: clean_listings, missing_markers
SELECT
    listing_id,
    name,
    zone,
    (
        SELECT max(restaurant_id) FROM dim_restaurant d
        WHERE d.name = c.name AND d.name NOT IN (FROM missing_markers)
    ) AS restaurant_id,
    (
        SELECT max(location_id) FROM dim_location
        WHERE neighbourhood = c.location AND neighbourhood NOT IN (FROM missing_markers)
    ) AS location_id,
    (
        SELECT max(cuisine_id) FROM dim_cuisine
        WHERE cuisine_name = c.primary_cuisine AND cuisine_name NOT IN (FROM missing_markers)
    ) AS cuisine_id,
    (
        SELECT max(rest_type_id) FROM dim_restaurant_type
        WHERE type_name = c.rest_type AND type_name NOT IN (FROM missing_markers)
    ) AS rest_type_id
FROM clean_listings c
