-- uses: dashboard_dataset, top_decile_vs_city
SELECT name, neighbourhood, zone, votes, rating, avg_cost_for_two
FROM dashboard_dataset
WHERE name IS NOT NULL
    AND zone IS NOT NULL
    AND votes > (SELECT vote_threshold FROM top_decile_vs_city)
    AND rating < (SELECT city_avg_rating FROM top_decile_vs_city)
