-- uses: top_neighbourhoods, cuisine_popularity_vs_quality, online_order_impact
-- uses: cost_quartiles_by_zone, popular_but_poorly_rated, restaurant_type_performance
-- uses: zone_market_gap
SELECT 'top_neighbourhoods' AS report, count(*) AS row_count, 5 AS column_count FROM top_neighbourhoods
UNION ALL SELECT 'cuisine_popularity_vs_quality', count(*), 6 FROM cuisine_popularity_vs_quality
UNION ALL SELECT 'online_order_impact', count(*), 5 FROM online_order_impact
UNION ALL SELECT 'cost_quartiles_by_zone', count(*), 4 FROM cost_quartiles_by_zone
UNION ALL SELECT 'popular_but_poorly_rated', count(*), 6 FROM popular_but_poorly_rated
UNION ALL SELECT 'restaurant_type_performance', count(*), 9 FROM restaurant_type_performance
UNION ALL SELECT 'zone_market_gap', count(*), 7 FROM zone_market_gap
