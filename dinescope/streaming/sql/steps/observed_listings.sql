-- Each observation of an existing listing as a cleaned listing, numbered by its message.
-- uses: cleaned_updates
SELECT * REPLACE (update_id AS listing_id), NULL::varchar AS address, NULL::varchar AS listed_under
FROM cleaned_updates
WHERE NOT removed
