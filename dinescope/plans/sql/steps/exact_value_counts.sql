-- The true frequency of every non-null value of every raw column.
SELECT column_name, value, count(*) AS listings
FROM (SELECT COLUMNS(*)::varchar FROM raw_listings) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
