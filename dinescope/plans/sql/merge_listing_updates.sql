-- uses: clean_listings, latest_updates
SELECT
    listing_id, name, online_order, book_table, rate, votes, location, zone, rest_type,
    primary_cuisine, approx_cost_for_two, update_id,
    CASE WHEN listing_id IN (SELECT listing_id FROM clean_listings) THEN 'updated' ELSE 'inserted' END
        AS action
FROM latest_updates
WHERE NOT removed
UNION ALL
SELECT
    listing_id, name, online_order, book_table, rate, votes, location, zone, rest_type,
    primary_cuisine, approx_cost_for_two, NULL, 'kept'
FROM clean_listings
ANTI JOIN latest_updates USING (listing_id)
