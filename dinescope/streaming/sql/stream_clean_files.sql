-- uses: all_delivered_listings as raw_listings, clean_listings
SELECT * FROM clean_listings
