-- The facts that a load makes, with texts in place of keys.
-- uses: accepted_listings
SELECT * EXCLUDE (listing_id) FROM accepted_listings WHERE neighbourhood IS NOT NULL
