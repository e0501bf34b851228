WITH neighbourhoods AS (
    SELECT
        zone,
        neighbourhood,
        count(*) AS n,
        count(rating) AS rated,
        sum(rating) AS rating_sum,
        round(sum(rating) * 100 / count(rating)) / 100 AS mean
    FROM fact_restaurant_performance
    JOIN dim_location USING (location_id)
    GROUP BY zone, neighbourhood
)
SELECT
    zone,
    sum(n)::bigint AS listings,
    round(sum(rating_sum) * 100 / sum(rated)) / 100 AS avg_rating,
    first(neighbourhood ORDER BY n DESC, neighbourhood) AS densest_neighbourhood,
    max(n) AS densest_listings,
    first(neighbourhood ORDER BY mean DESC, neighbourhood) FILTER (rated >= 10) AS best_neighbourhood,
    max(mean) FILTER (rated >= 10) AS best_avg_rating
FROM neighbourhoods
GROUP BY zone
