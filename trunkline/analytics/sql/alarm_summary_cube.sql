-- uses: network_events_enriched
SELECT grouping(region_id, event_category, severity)::INT AS rolled_up, region_id, event_category, severity,
       count(*) AS alarm_rows, count(DISTINCT equipment_id) AS equipment_count
FROM network_events_enriched
GROUP BY CUBE (region_id, event_category, severity)
HAVING alarm_rows > 0
