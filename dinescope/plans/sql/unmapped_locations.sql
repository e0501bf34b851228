-- uses: clean_listings
SELECT location, count(*) AS listings
FROM clean_listings
WHERE zone = 'Other' AND location IS NOT NULL
GROUP BY location
