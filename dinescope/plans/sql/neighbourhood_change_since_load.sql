-- uses: incoming_facts
WITH sides AS (
    SELECT
        side,
        neighbourhood,
        count(*) AS listings,
        round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
        round(sum(avg_cost_for_two) / count(avg_cost_for_two)) AS avg_cost
    FROM (
        SELECT 'new' AS side, neighbourhood, rating, avg_cost_for_two FROM incoming_facts
        UNION ALL
        SELECT 'old', neighbourhood, rating, avg_cost_for_two
        FROM fact_restaurant_performance JOIN dim_location USING (location_id)
    )
    GROUP BY side, neighbourhood
)
SELECT
    neighbourhood,
    CASE WHEN o.side IS NULL THEN 'new' WHEN n.side IS NULL THEN 'gone' ELSE 'both' END AS status,
    coalesce(o.listings, 0) AS old_listings,
    coalesce(n.listings, 0) AS new_listings,
    o.avg_rating AS old_avg_rating,
    n.avg_rating AS new_avg_rating,
    o.avg_cost AS old_avg_cost,
    n.avg_cost AS new_avg_cost
FROM (FROM sides WHERE side = 'old') o
FULL JOIN (FROM sides WHERE side = 'new') n USING (neighbourhood)
