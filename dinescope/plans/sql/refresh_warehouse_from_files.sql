-- uses: ingested_listings as raw_listings, incoming_facts
SELECT
    neighbourhood,
    zone,
    count(*) AS listings,
    count(rating) AS rated_listings,
    count(DISTINCT name) AS restaurants,
    count(DISTINCT cuisine_name) AS cuisines,
    count(DISTINCT type_name) AS types,
    sum(votes)::bigint AS total_votes,
    round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
    round(sum(avg_cost_for_two) / count(avg_cost_for_two)) AS avg_cost
FROM incoming_facts
GROUP BY neighbourhood, zone
