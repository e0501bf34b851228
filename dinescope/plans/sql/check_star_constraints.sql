WITH ids AS (
    SELECT 'dim_restaurant' AS table_name, 'restaurant_id' AS column_name, list(restaurant_id) AS ids
    FROM dim_restaurant
    UNION ALL SELECT 'dim_location', 'location_id', list(location_id) FROM dim_location
    UNION ALL SELECT 'dim_cuisine', 'cuisine_id', list(cuisine_id) FROM dim_cuisine
    UNION ALL SELECT 'dim_restaurant_type', 'rest_type_id', list(rest_type_id) FROM dim_restaurant_type
    UNION ALL SELECT 'fact_restaurant_performance', 'id', list(id) FROM fact_restaurant_performance
),
texts AS (
    SELECT 'dim_restaurant' AS table_name, 'name' AS column_name, 255 AS longest, list(name) AS texts
    FROM dim_restaurant
    UNION ALL SELECT 'dim_location', 'neighbourhood', 100, list(neighbourhood) FROM dim_location
    UNION ALL SELECT 'dim_location', 'zone', 50, list(zone) FROM dim_location
    UNION ALL SELECT 'dim_cuisine', 'cuisine_name', 100, list(cuisine_name) FROM dim_cuisine
    UNION ALL SELECT 'dim_cuisine', 'cuisine_category', 50, list(cuisine_category) FROM dim_cuisine
    UNION ALL SELECT 'dim_restaurant_type', 'type_name', 100, list(type_name) FROM dim_restaurant_type
),
orphans AS (
    SELECT
        count(f.restaurant_id) - count(r.restaurant_id) AS restaurant_id,
        count(f.location_id) - count(l.location_id) AS location_id,
        count(f.cuisine_id) - count(c.cuisine_id) AS cuisine_id,
        count(f.rest_type_id) - count(t.rest_type_id) AS rest_type_id
    FROM fact_restaurant_performance f
    LEFT JOIN dim_restaurant r USING (restaurant_id)
    LEFT JOIN dim_location l USING (location_id)
    LEFT JOIN dim_cuisine c USING (cuisine_id)
    LEFT JOIN dim_restaurant_type t USING (rest_type_id)
)
SELECT
    table_name,
    column_name,
    'primary_key' AS rule,
    coalesce(len(ids) - list_unique(ids), 0)::bigint AS violations
FROM ids
UNION ALL
SELECT table_name, column_name, 'not_null', coalesce(len([1 FOR t IN texts IF t IS NULL]), 0)
FROM texts
WHERE column_name != 'cuisine_category'
UNION ALL
SELECT table_name, column_name, 'max_length', coalesce(len([1 FOR t IN texts IF length(t) > longest]), 0)
FROM texts
UNION ALL
SELECT 'fact_restaurant_performance', column_name, 'foreign_key', violations
FROM orphans UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
