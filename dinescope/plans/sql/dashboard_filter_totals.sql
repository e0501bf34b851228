SELECT
    grouping(zone) = 1 AS all_zones,
    grouping(type_name) = 1 AS all_types,
    grouping(online_order_flag) = 1 AS all_online,
    zone,
    type_name,
    online_order_flag,
    count(*) AS listings,
    count(rating) AS rated_listings,
    count(DISTINCT restaurant_id) AS restaurants,
    sum(votes)::bigint AS total_votes,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
    round(sum(avg_cost_for_two) / count(avg_cost_for_two)) AS avg_cost
FROM fact_restaurant_performance
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_restaurant_type USING (rest_type_id)
GROUP BY CUBE (zone, type_name, online_order_flag)
HAVING listings > 0
