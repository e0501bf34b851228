-- uses: cleaned_updates
SELECT
    update_id, listing_id, timezone('UTC', scraped_at) AS scraped_at, removed,
    epoch_us(received_at) - epoch_us(u.scraped_at) > 86400000000 AS late,
    name, online_order, book_table, rate, votes, location, zone, rest_type, primary_cuisine,
    approx_cost_for_two
FROM cleaned_updates u
WHERE listing_id IS NOT NULL AND u.scraped_at IS NOT NULL
