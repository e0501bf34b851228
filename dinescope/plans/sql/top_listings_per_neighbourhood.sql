-- uses: dashboard_dataset
SELECT
    neighbourhood,
    zone,
    row_number() OVER (
        PARTITION BY neighbourhood, zone ORDER BY rating DESC, votes DESC NULLS LAST, id
    )::int AS position,
    id,
    name,
    rating,
    votes
FROM dashboard_dataset
WHERE rating IS NOT NULL AND zone IS NOT NULL AND name IS NOT NULL
QUALIFY position <= 5
