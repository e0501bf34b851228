SELECT 'dim_restaurant' AS dimension, restaurant_id AS member_id, name AS member
FROM dim_restaurant ANTI JOIN fact_restaurant_performance USING (restaurant_id)
UNION ALL
SELECT 'dim_location', location_id, neighbourhood
FROM dim_location ANTI JOIN fact_restaurant_performance USING (location_id)
UNION ALL
SELECT 'dim_cuisine', cuisine_id, cuisine_name
FROM dim_cuisine ANTI JOIN fact_restaurant_performance USING (cuisine_id)
UNION ALL
SELECT 'dim_restaurant_type', rest_type_id, type_name
FROM dim_restaurant_type ANTI JOIN fact_restaurant_performance USING (rest_type_id)
