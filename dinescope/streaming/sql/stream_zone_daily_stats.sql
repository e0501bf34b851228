-- uses: cleaned_updates
SELECT
    timezone('UTC', scraped_at)::date AS day,
    zone,
    count(*) AS observations,
    count(*) FILTER (epoch_us(received_at) - epoch_us(scraped_at) > 86400000000) AS late_observations,
    count(*) FILTER (online_order) AS online_observations,
    count(*) FILTER (rate BETWEEN 0 AND 5) AS rated_observations,
    avg(rate) FILTER (rate BETWEEN 0 AND 5) AS avg_rating
FROM cleaned_updates
WHERE scraped_at IS NOT NULL AND NOT removed
GROUP BY day, zone
