-- Each message of the change feed once, with typed values and its zone.
-- uses: parsed_updates
SELECT u.* REPLACE (coalesce(removed, false) AS removed), coalesce(zone, 'Other') AS zone
FROM parsed_updates u
LEFT JOIN zone_lookup USING (location)
