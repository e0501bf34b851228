-- uses: dashboard_dataset
SELECT type_name, count(*) AS listings, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM dashboard_dataset
GROUP BY type_name
