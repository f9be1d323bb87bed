-- uses: network_events_enriched
SELECT date_trunc('hour', event_time) AS hour_start, event_category, count(*) AS alarm_rows,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alarms,
       count(DISTINCT equipment_id) AS equipment_count
FROM network_events_enriched
WHERE event_time IS NOT NULL
GROUP BY ALL
