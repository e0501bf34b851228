WITH facts AS (
    SELECT *, votes > round(quantile_cont(votes::double, 0.9) OVER (), 2) AS in_top
    FROM fact_restaurant_performance
)
SELECT
    round(quantile_cont(votes::double, 0.9), 2) AS vote_threshold,
    count(rating) FILTER (in_top) AS top_listings,
    sum(rating * 10) FILTER (in_top) / (10 * top_listings) AS top_avg_rating,
    count(rating) AS city_listings,
    sum(rating * 10) / (10 * city_listings) AS city_avg_rating,
    top_avg_rating - city_avg_rating AS rating_gap
FROM facts
