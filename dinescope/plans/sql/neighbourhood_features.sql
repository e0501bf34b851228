SELECT
    neighbourhood,
    zone,
    count(*) AS total_restaurants,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
    round(sum(votes) / count(votes)) AS avg_votes,
    round(sum(avg_cost_for_two) / count(avg_cost_for_two)) AS avg_cost,
    round(count(*) FILTER (online_order_flag) * 100 / count(*)) / 100 AS pct_online_order,
    round(count(*) FILTER (book_table_flag) * 100 / count(*)) / 100 AS pct_book_table,
    count(DISTINCT cuisine_id) AS cuisine_diversity
FROM fact_restaurant_performance
JOIN dim_location USING (location_id)
WHERE rating IS NOT NULL
GROUP BY neighbourhood, zone
HAVING total_restaurants >= 5
