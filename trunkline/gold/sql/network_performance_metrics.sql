-- uses: network_inventory, network_events_enriched
SELECT i.element_id, i.hostname, i.network_status, i.region_id,
       count(alarm_id) AS alarm_count, count(*) FILTER (severity = 'CRITICAL') AS critical_alarms,
       avg(alarm_value) FILTER (event_category = 'PERFORMANCE') AS avg_performance_value,
       max(event_time) AS last_event_time, count(DISTINCT event_category) AS event_category_count,
       CASE WHEN critical_alarms > 5 THEN 0 WHEN alarm_count > 20 THEN 25 WHEN alarm_count > 10 THEN 50
            WHEN alarm_count > 5 THEN 75 ELSE 100 END AS network_health_score
FROM network_inventory i LEFT JOIN network_events_enriched e ON e.element_id = i.element_id
GROUP BY i.element_id, i.hostname, i.network_status, i.region_id
