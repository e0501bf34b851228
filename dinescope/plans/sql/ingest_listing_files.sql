-- uses: delivered_records
SELECT * EXCLUDE (file_id)
FROM delivered_records
WHERE file_id IN (SELECT max(file_id) FROM listing_files GROUP BY file_name)
