-- uses: standardize_features
WITH squares AS (
    SELECT
        feature[3:] AS feature,
        (z - avg(z) OVER city) ** 2 AS total,
        (avg(z) OVER (PARTITION BY feature, zone) - avg(z) OVER city) ** 2 AS explained
    FROM (UNPIVOT standardize_features ON COLUMNS('^z_') INTO NAME feature VALUE z)
    WINDOW city AS (PARTITION BY feature)
)
SELECT
    wanted.feature,
    (SELECT count(*) FROM standardize_features) AS points,
    (SELECT count(DISTINCT zone) FROM standardize_features) AS zones,
    sum(explained) / nullif(sum(total), 0) AS explained_share
FROM unnest([
    'avg_rating', 'avg_votes', 'avg_cost', 'pct_online_order', 'pct_book_table',
    'cuisine_diversity', 'all'
]) wanted(feature)
LEFT JOIN squares ON wanted.feature IN (squares.feature, 'all')
GROUP BY wanted.feature
