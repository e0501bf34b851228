WITH repointed AS (
    SELECT
        f.*,
        coalesce(r.survivor, restaurant_id) AS restaurant,
        coalesce(l.survivor, location_id) AS location,
        coalesce(c.survivor, cuisine_id) AS cuisine,
        coalesce(t.survivor, rest_type_id) AS rest_type
    FROM fact_restaurant_performance f
    LEFT JOIN (
        SELECT *, min(restaurant_id) OVER (PARTITION BY name) AS survivor FROM dim_restaurant
    ) r USING (restaurant_id)
    LEFT JOIN (
        SELECT *, min(location_id) OVER (PARTITION BY neighbourhood, zone) AS survivor
        FROM dim_location
    ) l USING (location_id)
    LEFT JOIN (
        SELECT *, min(cuisine_id) OVER (PARTITION BY cuisine_name) AS survivor FROM dim_cuisine
    ) c USING (cuisine_id)
    LEFT JOIN (
        SELECT *, min(rest_type_id) OVER (PARTITION BY type_name) AS survivor
        FROM dim_restaurant_type
    ) t USING (rest_type_id)
)
SELECT
    id,
    restaurant AS restaurant_id,
    location AS location_id,
    cuisine AS cuisine_id,
    rest_type AS rest_type_id,
    (restaurant IS DISTINCT FROM p.restaurant_id)::int
        + (location IS DISTINCT FROM p.location_id)::int
        + (cuisine IS DISTINCT FROM p.cuisine_id)::int
        + (rest_type IS DISTINCT FROM p.rest_type_id)::int AS keys_changed
FROM repointed p
