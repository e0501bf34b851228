-- The ingested records as raw listings.
-- uses: ingest_listing_files
SELECT * EXCLUDE (file_name) FROM ingest_listing_files
