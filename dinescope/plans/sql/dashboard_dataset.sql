SELECT
    id, name, neighbourhood, zone, cuisine_name, type_name, rating::double AS rating, votes,
    avg_cost_for_two, online_order_flag, book_table_flag
FROM fact_restaurant_performance
LEFT JOIN dim_restaurant USING (restaurant_id)
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_cuisine USING (cuisine_id)
LEFT JOIN dim_restaurant_type USING (rest_type_id)
