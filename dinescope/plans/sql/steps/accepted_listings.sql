-- The listings that a load accepts, under the warehouse's column names.
-- uses: screened_listings
SELECT
    listing_id,
    name,
    location AS neighbourhood,
    zone,
    primary_cuisine AS cuisine_name,
    rest_type AS type_name,
    TRY_CAST(round(TRY_CAST(rate::varchar AS decimal(38, 20)), 1) AS decimal(3, 1)) AS rating,
    votes,
    TRY_CAST(round(approx_cost_for_two) AS int) AS avg_cost_for_two,
    online_order AS online_order_flag,
    book_table AS book_table_flag
FROM screened_listings
WHERE len(broken_rules) = 0 OR broken_rules = ['location_missing']
