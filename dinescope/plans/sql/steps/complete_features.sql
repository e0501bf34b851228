-- The neighbourhoods that have all six features.
-- uses: neighbourhood_features
SELECT * FROM neighbourhood_features WHERE avg_votes IS NOT NULL AND avg_cost IS NOT NULL
