SELECT
    type_name,
    count(*) AS restaurant_count,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
    round(sum(votes) / count(votes)) AS avg_votes,
    round(sum(avg_cost_for_two) / count(avg_cost_for_two)) AS avg_cost,
    count(*) FILTER (online_order_flag) AS online_order_count,
    round(online_order_count * 1000 / restaurant_count) / 10 AS online_order_pct,
    rank() OVER (ORDER BY avg_rating DESC) AS rating_rank,
    rank() OVER (ORDER BY restaurant_count DESC) AS volume_rank
FROM fact_restaurant_performance
JOIN dim_restaurant_type USING (rest_type_id)
WHERE rating IS NOT NULL
GROUP BY type_name
