SELECT ingestion_time::DATE AS ingestion_date,
       CASE WHEN delay IS NULL THEN 'UNDATED' WHEN delay < 0 THEN 'CLOCK_AHEAD' WHEN delay <= 60 THEN 'WITHIN_MINUTE'
            WHEN delay <= 3600 THEN 'WITHIN_HOUR' WHEN delay <= 86400 THEN 'WITHIN_DAY'
            WHEN delay <= 604800 THEN 'WITHIN_WEEK' ELSE 'LATER' END AS delay_band,
       count(*) AS alarm_rows, min(delay) AS least_seconds, max(delay) AS greatest_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY ingestion_date) AS share_of_day
FROM (SELECT *, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS delay FROM network_events)
GROUP BY ingestion_date, delay_band
