-- The records of all readable deliveries, superseded or not, as raw listings.
-- uses: delivered_records
SELECT * EXCLUDE (file_id, file_name) FROM delivered_records
