SELECT
    cuisine_name,
    count(*) AS restaurant_count,
    sum(votes)::bigint AS total_votes,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
    rank() OVER (ORDER BY total_votes DESC NULLS FIRST) AS popularity_rank,
    rank() OVER (ORDER BY sum(rating) * 10 / count(rating) DESC) AS quality_rank
FROM fact_restaurant_performance
JOIN dim_cuisine USING (cuisine_id)
WHERE rating IS NOT NULL
GROUP BY cuisine_name
