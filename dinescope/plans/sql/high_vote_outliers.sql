-- uses: complete_features
SELECT neighbourhood, zone, avg_votes, round(quantile_cont(avg_votes, 0.85) OVER (), 2) AS threshold
FROM complete_features
QUALIFY avg_votes > threshold
