-- uses: clean_listings, missing_markers
SELECT * REPLACE (
    CASE WHEN name NOT IN (FROM missing_markers) THEN name END AS name,
    CASE WHEN address NOT IN (FROM missing_markers) THEN address END AS address,
    CASE WHEN location NOT IN (FROM missing_markers) THEN location END AS location,
    CASE WHEN rest_type NOT IN (FROM missing_markers) THEN rest_type END AS rest_type,
    CASE WHEN cuisines NOT IN (FROM missing_markers) THEN cuisines END AS cuisines,
    CASE WHEN listed_under NOT IN (FROM missing_markers) THEN listed_under END AS listed_under,
    CASE WHEN zone NOT IN (FROM missing_markers) THEN zone END AS zone,
    CASE WHEN primary_cuisine NOT IN (FROM missing_markers) THEN primary_cuisine END
        AS primary_cuisine
)
FROM clean_listings
