-- uses: network_events_enriched
SELECT region_id, event_time::DATE AS event_date, count(*) AS alarm_rows,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alarms
FROM network_events_enriched
GROUP BY ALL
