-- uses: network_events_enriched
SELECT region_id, event_time::DATE AS event_date,
       count(*) FILTER (ingestion_time::DATE <= event_time::DATE) AS published_rows,
       count(*) FILTER (ingestion_time::DATE > event_time::DATE) AS late_rows, count(*) AS restated_rows,
       count(*) FILTER (severity = 'CRITICAL') AS restated_critical, max(ingestion_time) AS last_arrival
FROM network_events_enriched
GROUP BY region_id, event_date
HAVING late_rows > 0
