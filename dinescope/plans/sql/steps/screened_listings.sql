-- Cleaned listings with rounded measures and the list of warehouse rules that each breaks.
-- uses: publish_cleaned_listings
SELECT
    *,
    list_filter([
        CASE WHEN name IS NULL THEN 'name_missing' END,
        CASE WHEN zone IS NULL THEN 'zone_missing' END,
        CASE WHEN location IS NULL THEN 'location_missing' END,
        CASE WHEN length(name) > 255 THEN 'name_too_long' END,
        CASE WHEN length(zone) > 50 THEN 'zone_too_long' END,
        CASE WHEN length(location) > 100 THEN 'location_too_long' END,
        CASE WHEN length(rest_type) > 100 THEN 'type_too_long' END,
        CASE WHEN length(primary_cuisine) > 100 THEN 'cuisine_too_long' END,
        CASE WHEN abs(rate) >= 99.95 THEN 'rating_out_of_range' END,
        CASE
            WHEN round(approx_cost_for_two) NOT BETWEEN -2147483648 AND 2147483647
            THEN 'cost_out_of_range'
        END
    ], lambda rule: rule IS NOT NULL) AS broken_rules
FROM publish_cleaned_listings
