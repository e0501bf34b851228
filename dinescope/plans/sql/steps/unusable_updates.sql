-- The messages that lack a listing or a time.
SELECT DISTINCT update_id FROM listing_updates WHERE listing_id IS NULL OR scraped_at IS NULL
