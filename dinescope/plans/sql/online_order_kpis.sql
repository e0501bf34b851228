SELECT
    count(*) FILTER (online) AS online_listings,
    count(*) FILTER (NOT online) AS offline_listings,
    avg(votes) FILTER (online) AS online_avg_votes,
    avg(votes) FILTER (NOT online) AS offline_avg_votes,
    sum(rating * 10) FILTER (online) / (10 * online_listings) AS online_avg_rating,
    sum(rating * 10) FILTER (NOT online) / (10 * offline_listings) AS offline_avg_rating,
    100 * (online_avg_votes / nullif(offline_avg_votes, 0) - 1) AS vote_uplift_pct,
    online_avg_rating - offline_avg_rating AS rating_diff
FROM (SELECT *, online_order_flag IS TRUE AS online FROM fact_restaurant_performance)
WHERE rating IS NOT NULL
