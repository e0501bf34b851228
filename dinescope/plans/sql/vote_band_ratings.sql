WITH facts AS (
    SELECT
        *,
        quantile_cont(votes::double, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) OVER () AS cuts
    FROM fact_restaurant_performance
    WHERE votes IS NOT NULL
)
SELECT
    (1 + len([cut FOR cut IN cuts IF votes > round(cut, 2)]))::int AS band,
    count(*) AS listings,
    min(votes) AS min_votes,
    max(votes) AS max_votes,
    count(rating) AS rated_listings,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating
FROM facts
GROUP BY band
