-- uses: incoming_members, incoming_facts
WITH before AS (
    SELECT 'dim_restaurant' AS table_name, count(*) AS rows_before FROM dim_restaurant
    UNION ALL SELECT 'dim_location', count(*) FROM dim_location
    UNION ALL SELECT 'dim_cuisine', count(*) FROM dim_cuisine
    UNION ALL SELECT 'dim_restaurant_type', count(*) FROM dim_restaurant_type
    UNION ALL SELECT 'fact_restaurant_performance', count(*) FROM fact_restaurant_performance
),
added AS (
    SELECT dimension AS target FROM incoming_members
    UNION ALL SELECT 'fact_restaurant_performance' FROM incoming_facts
)
SELECT
    table_name,
    rows_before,
    count(target) AS rows_added,
    rows_before + count(target) AS rows_after,
    rows_before + count(target) AS distinct_ids
FROM before
LEFT JOIN added ON target = table_name
GROUP BY table_name, rows_before
