-- uses: cleaned_updates
WITH observations AS (
    SELECT
        listing_id,
        scraped_at,
        struct_pack(
            removed,
            location := CASE WHEN NOT removed THEN location END,
            rate := CASE WHEN NOT removed THEN rate END,
            approx_cost_for_two := CASE WHEN NOT removed THEN approx_cost_for_two END,
            online_order := CASE WHEN NOT removed THEN online_order END
        ) AS state
    FROM cleaned_updates
    WHERE listing_id IS NOT NULL AND scraped_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY update_id DESC) = 1
),
compared AS (
    SELECT
        *,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS changed
    FROM observations
),
numbered AS (
    SELECT *, sum(changed::int) OVER (PARTITION BY listing_id ORDER BY scraped_at)::int AS version
    FROM compared
)
SELECT
    listing_id,
    version,
    timezone('UTC', min(scraped_at)) AS valid_from,
    lead(timezone('UTC', min(scraped_at))) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
    state.*,
    count(*) AS observations
FROM numbered
GROUP BY listing_id, version, state
