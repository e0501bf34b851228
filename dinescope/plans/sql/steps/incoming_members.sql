-- The dimension members that a load makes.
-- uses: accepted_listings
SELECT *
FROM (
    SELECT 'dim_restaurant' AS dimension, name AS member, NULL AS zone FROM accepted_listings
    UNION SELECT 'dim_location', neighbourhood, zone FROM accepted_listings
    UNION SELECT 'dim_cuisine', cuisine_name, NULL FROM accepted_listings
    UNION SELECT 'dim_restaurant_type', type_name, NULL FROM accepted_listings
)
WHERE member IS NOT NULL
