-- uses: network_events_enriched
SELECT equipment_id, CASE WHEN element_id IS NULL THEN 'UNKNOWN' ELSE 'NO_REGION' END AS reason,
       count(*) AS alarm_rows, count(*) FILTER (severity = 'CRITICAL') AS critical_alarms,
       min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM network_events_enriched
WHERE equipment_id IS NOT NULL AND region_id IS NULL
GROUP BY ALL
