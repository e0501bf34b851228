-- uses: latest_updates
SELECT
    listing_id, update_id, timezone('UTC', scraped_at) AS scraped_at, name, online_order, book_table,
    rate, votes, location, zone, rest_type, primary_cuisine, approx_cost_for_two
FROM latest_updates
WHERE NOT removed
