WITH zones AS (
    SELECT zone, count(*) AS n, (sum(rating) * 10)::hugeint AS tenths, sum(avg_cost_for_two) AS cost
    FROM fact_restaurant_performance
    LEFT JOIN dim_location USING (location_id)
    WHERE rating IS NOT NULL AND avg_cost_for_two IS NOT NULL
    GROUP BY zone
),
compared AS (
    SELECT
        *,
        sum(n) OVER () AS city_n,
        sum(tenths) OVER () AS city_tenths,
        tenths * city_n - city_tenths * n AS rating_excess,
        cost * city_n - sum(cost) OVER () * n AS cost_excess
    FROM zones
)
SELECT
    zone,
    round(tenths * 10 / n) / 100 AS zone_avg_rating,
    round(cost / n) AS zone_avg_cost,
    round(city_tenths * 10 / city_n) / 100 AS city_avg_rating,
    round(rating_excess * 10 / (n * city_n))::bigint / 100 AS rating_gap,
    n AS restaurant_count,
    CASE
        WHEN cost_excess > 0 AND rating_excess < 0 THEN 'High Cost, Low Quality ⚠️'
        WHEN cost_excess < 0 AND rating_excess > 0 THEN 'Low Cost, High Quality ✅'
        ELSE 'Balanced'
    END AS market_signal
FROM compared
WHERE zone IS NOT NULL
