SELECT 'dim_restaurant' AS table_name, count(*) AS row_count FROM dim_restaurant
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_cuisine', count(*) FROM dim_cuisine
UNION ALL SELECT 'dim_restaurant_type', count(*) FROM dim_restaurant_type
UNION ALL SELECT 'fact_restaurant_performance', count(*) FROM fact_restaurant_performance
