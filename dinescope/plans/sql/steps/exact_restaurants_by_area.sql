-- The true number of distinct restaurant names in each area.
SELECT
    CASE grouping(zone, neighbourhood) WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'zone' ELSE 'city' END
        AS level,
    zone,
    neighbourhood,
    count(*) AS listings,
    count(DISTINCT name) AS restaurants
FROM fact_restaurant_performance
JOIN dim_location USING (location_id)
JOIN dim_restaurant USING (restaurant_id)
GROUP BY ROLLUP (zone, neighbourhood)
