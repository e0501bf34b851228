SELECT
    if(grouping(zone) = 1, 'city', 'zone') AS scope,
    zone,
    cuisine_name,
    count(*) AS listings,
    sum(votes)::bigint AS total_votes,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating
FROM fact_restaurant_performance
JOIN dim_cuisine USING (cuisine_id)
LEFT JOIN dim_location USING (location_id)
WHERE rating IS NOT NULL
GROUP BY GROUPING SETS ((cuisine_name), (zone, cuisine_name))
HAVING grouping(zone) = 1 OR zone IS NOT NULL
