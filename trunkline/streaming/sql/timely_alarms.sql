-- uses: network_events_enriched
SELECT *
FROM network_events_enriched
WHERE event_time BETWEEN ingestion_time - INTERVAL 24 HOURS AND ingestion_time + INTERVAL 24 HOURS
