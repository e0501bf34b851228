-- uses: named_cuisines
SELECT
    cuisine,
    count(*) AS listings,
    count(*) FILTER (cuisine = primary_cuisine) AS primary_listings,
    count(*) FILTER (rate BETWEEN 0 AND 5) AS rated_listings,
    (sum(votes) FILTER (rate BETWEEN 0 AND 5))::bigint AS total_votes,
    avg(rate) FILTER (rate BETWEEN 0 AND 5) AS avg_rating
FROM named_cuisines
GROUP BY cuisine
