SELECT
    neighbourhood,
    zone,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
    count(*) AS total_restaurants,
    sum(votes)::bigint AS total_votes
FROM fact_restaurant_performance
JOIN dim_location USING (location_id)
WHERE rating IS NOT NULL
GROUP BY neighbourhood, zone
HAVING total_restaurants >= 10
ORDER BY avg_rating DESC, neighbourhood, zone
LIMIT 10
