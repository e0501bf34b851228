-- uses: dashboard_dataset
WITH peers AS (
    SELECT
        zone,
        count(*) FILTER (online) AS online_listings,
        count(*) FILTER (NOT online) AS offline_listings,
        avg(rating) FILTER (online) - avg(rating) FILTER (NOT online) AS rating_diff,
        avg(votes) FILTER (online) - avg(votes) FILTER (NOT online) AS votes_diff
    FROM (SELECT *, online_order_flag IS TRUE AS online FROM dashboard_dataset)
    WHERE rating IS NOT NULL AND votes IS NOT NULL AND zone IS NOT NULL AND type_name IS NOT NULL
    GROUP BY zone, neighbourhood, type_name
)
SELECT
    zone,
    count(*) AS peer_groups,
    sum(online_listings)::bigint AS online_listings,
    sum(offline_listings)::bigint AS offline_listings,
    sum(rating_diff * online_listings) / sum(online_listings) AS rating_diff,
    sum(votes_diff * online_listings) / sum(online_listings) AS votes_diff
FROM peers
WHERE peers.online_listings > 0 AND peers.offline_listings > 0
GROUP BY zone
