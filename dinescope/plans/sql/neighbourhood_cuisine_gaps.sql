-- uses: dashboard_dataset
WITH facts AS (FROM dashboard_dataset WHERE zone IS NOT NULL AND cuisine_name IS NOT NULL),
areas AS (SELECT neighbourhood, zone, count(*) AS area_size FROM facts GROUP BY ALL),
cuisines AS (SELECT cuisine_name, count(*) AS cuisine_size FROM facts GROUP BY ALL),
city AS (SELECT count(*) AS city_size FROM facts),
cells AS (SELECT neighbourhood, zone, cuisine_name, count(*) AS n FROM facts GROUP BY ALL)
SELECT
    neighbourhood,
    zone,
    cuisine_name,
    coalesce(n, 0) AS listings,
    area_size * cuisine_size / city_size AS expected_listings,
    expected_listings - listings AS shortfall
FROM (FROM areas, cuisines, city)
LEFT JOIN cells USING (neighbourhood, zone, cuisine_name)
WHERE area_size * cuisine_size >= (listings + 1) * city_size
