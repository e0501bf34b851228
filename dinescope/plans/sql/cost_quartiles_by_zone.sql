-- uses: dashboard_dataset
SELECT
    zone,
    name,
    avg_cost_for_two,
    ntile(4) OVER (PARTITION BY zone ORDER BY avg_cost_for_two, name)::int AS cost_quartile
FROM dashboard_dataset
WHERE zone IS NOT NULL AND name IS NOT NULL AND avg_cost_for_two IS NOT NULL
