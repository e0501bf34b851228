-- The typed records of every readable delivery.
-- uses: inspected_files, missing_markers
WITH texts AS (
    SELECT
        file_id,
        file_name,
        header,
        [CASE WHEN NOT list_contains(markers, field) THEN field END FOR field IN record] AS fields
    FROM (
        SELECT *, unnest(records) AS record, (SELECT list(marker) FROM missing_markers) AS markers
        FROM inspected_files
        WHERE status = 'ok'
    )
)
SELECT
    file_id,
    file_name,
    TRY_CAST(regexp_extract(fields[list_position(header, 'listing_id')], '^[+-]?[0-9]+$') AS bigint)
        AS listing_id,
    fields[list_position(header, 'name')] AS name,
    fields[list_position(header, 'address')] AS address,
    fields[list_position(header, 'online_order')] AS online_order,
    fields[list_position(header, 'book_table')] AS book_table,
    fields[list_position(header, 'rate')] AS rate,
    TRY_CAST(regexp_extract(fields[list_position(header, 'votes')], '^[+-]?[0-9]+$') AS int) AS votes,
    fields[list_position(header, 'phone')] AS phone,
    fields[list_position(header, 'location')] AS location,
    fields[list_position(header, 'rest_type')] AS rest_type,
    fields[list_position(header, 'dish_liked')] AS dish_liked,
    fields[list_position(header, 'cuisines')] AS cuisines,
    fields[list_position(header, 'approx_cost(for two people)')] AS approx_cost,
    fields[list_position(header, 'reviews_list')] AS reviews_list,
    fields[list_position(header, 'menu_item')] AS menu_item,
    fields[list_position(header, 'listed_under')] AS listed_under
FROM texts
