-- The last observation of each listing.
-- uses: cleaned_updates
SELECT *
FROM cleaned_updates
WHERE listing_id IS NOT NULL AND scraped_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, update_id DESC) = 1
