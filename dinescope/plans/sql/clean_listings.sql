-- uses: parsed_listings
SELECT
    listing_id, name, address, online_order, book_table, rate, votes, location, rest_type, cuisines,
    approx_cost_for_two, listed_under, coalesce(zone, 'Other') AS zone, primary_cuisine
FROM parsed_listings
LEFT JOIN zone_lookup USING (location)
