SELECT
    name,
    count(*) AS listings,
    count(DISTINCT neighbourhood) AS neighbourhoods,
    count(DISTINCT zone) AS zones,
    sum(votes)::bigint AS total_votes,
    count(rating) AS rated_listings,
    min(rating)::double AS min_rating,
    max(rating)::double AS max_rating,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating
FROM fact_restaurant_performance
JOIN dim_restaurant USING (restaurant_id)
JOIN dim_location USING (location_id)
GROUP BY name
HAVING neighbourhoods >= 2
