-- uses: dashboard_dataset
WITH costs AS (
    SELECT
        zone,
        avg_cost_for_two AS cost,
        quantile_cont(avg_cost_for_two::double, [0.25, 0.5, 0.75]) OVER (PARTITION BY zone) AS q,
        cost BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM dashboard_dataset
    WHERE avg_cost_for_two IS NOT NULL
)
SELECT
    zone,
    count(*) AS listings,
    min(cost) AS min_cost,
    q[1] AS q1,
    q[2] AS median,
    q[3] AS q3,
    max(cost) AS max_cost,
    min(cost) FILTER (inside) AS whisker_low,
    max(cost) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM costs
GROUP BY zone, q
