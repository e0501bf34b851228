SELECT
    if(online_order_flag, 'Online Available', 'No Online Order') AS order_type,
    count(*) AS total_restaurants,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
    round(sum(votes) / count(votes)) AS avg_votes,
    round(sum(avg_cost_for_two) / count(avg_cost_for_two)) AS avg_cost_inr
FROM fact_restaurant_performance
WHERE rating IS NOT NULL
GROUP BY online_order_flag
