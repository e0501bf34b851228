SELECT
    neighbourhood,
    zone,
    count(*) AS listings,
    count(rating) AS rated_listings,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating
FROM fact_restaurant_performance
LEFT JOIN dim_location USING (location_id)
GROUP BY neighbourhood, zone
