-- uses: clean_listings
SELECT
    column_name, null_count, (SELECT count(*) FROM clean_listings) AS total_rows, 14 AS total_columns
FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM clean_listings)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
WHERE null_count > 0
