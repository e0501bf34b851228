-- uses: screened_listings
SELECT listing_id, name, location, unnest(broken_rules) AS rule FROM screened_listings
