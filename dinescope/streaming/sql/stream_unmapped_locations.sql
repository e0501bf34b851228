-- uses: cleaned_updates
SELECT
    location,
    count(*) AS observations,
    timezone('UTC', min(received_at)) AS first_received_at,
    timezone('UTC', max(received_at)) AS last_received_at
FROM cleaned_updates
ANTI JOIN zone_lookup USING (location)
WHERE location IS NOT NULL AND NOT removed
GROUP BY location
