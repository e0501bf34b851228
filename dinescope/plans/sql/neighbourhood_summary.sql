SELECT
    neighbourhood,
    zone,
    count(*) AS listings,
    count(rating) AS rated_listings,
    count(DISTINCT restaurant_id) AS restaurants,
    count(DISTINCT cuisine_id) AS cuisines,
    count(DISTINCT rest_type_id) AS types,
    sum(votes)::bigint AS total_votes,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
    round(sum(avg_cost_for_two) / count(avg_cost_for_two)) AS avg_cost
FROM fact_restaurant_performance
JOIN dim_location USING (location_id)
GROUP BY neighbourhood, zone
