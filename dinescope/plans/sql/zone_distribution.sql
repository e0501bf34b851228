-- uses: clean_listings
SELECT zone, count(*) AS listings FROM clean_listings GROUP BY zone
