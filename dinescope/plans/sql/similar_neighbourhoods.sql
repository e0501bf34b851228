-- uses: standardize_features
WITH points AS (
    SELECT neighbourhood, zone, [*COLUMNS('^z_')] AS vector FROM standardize_features
),
pairs AS (
    SELECT
        a.neighbourhood,
        a.zone,
        b.neighbourhood AS similar_neighbourhood,
        b.zone AS similar_zone,
        list_distance(a.vector, b.vector) AS distance
    FROM points a
    JOIN points b ON (a.neighbourhood, a.zone) != (b.neighbourhood, b.zone)
)
SELECT
    neighbourhood,
    zone,
    row_number() OVER (
        PARTITION BY neighbourhood, zone
        ORDER BY round(distance, 9), similar_neighbourhood, similar_zone
    )::int AS position,
    similar_neighbourhood,
    similar_zone,
    distance
FROM pairs
QUALIFY position <= 5
