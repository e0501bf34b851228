-- The facts that the change feed makes, with texts in place of keys.
-- uses: observed_listings as clean_listings, accepted_listings
SELECT listing_id AS update_id, * EXCLUDE (listing_id) REPLACE (rating::double AS rating)
FROM accepted_listings
WHERE neighbourhood IS NOT NULL
