-- The true number of values and of distinct values in each raw column, and in whole rows.
-- uses: exact_value_counts
SELECT column_name, sum(listings)::bigint AS non_null, count(*) AS distinct_values
FROM exact_value_counts
GROUP BY column_name
UNION ALL
SELECT '*', count(*), count(DISTINCT listing) FROM raw_listings listing
