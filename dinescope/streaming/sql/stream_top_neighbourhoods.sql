-- uses: merge_listing_updates
SELECT
    location AS neighbourhood,
    zone,
    round(sum(round(rate::varchar::decimal(38, 20), 1)) * 100 / count(*)) / 100 AS avg_rating,
    count(*) AS total_restaurants,
    sum(votes)::bigint AS total_votes
FROM merge_listing_updates
WHERE location IS NOT NULL AND rate BETWEEN 0 AND 5
GROUP BY location, zone
HAVING total_restaurants >= 10
ORDER BY avg_rating DESC, neighbourhood
LIMIT 10
