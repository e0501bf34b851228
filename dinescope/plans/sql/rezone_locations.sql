SELECT
    location_id,
    neighbourhood,
    l.zone AS old_zone,
    coalesce(z.zone, 'Other') AS new_zone,
    (SELECT count(*) FROM fact_restaurant_performance f WHERE f.location_id = l.location_id) AS listings
FROM dim_location l
LEFT JOIN zone_lookup z ON z.location = l.neighbourhood
WHERE old_zone != new_zone
