WITH openings AS (
    SELECT DISTINCT equipment_id, event_time AS storm_start
    FROM network_events
    WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY coalesce(
        event_time > lag(event_time) OVER (PARTITION BY equipment_id ORDER BY event_time) + INTERVAL 5 MINUTES,
        true
    )
)
SELECT e.equipment_id, storm_start, max(event_time) AS storm_end, count(*) AS alarm_rows,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alarms, count(DISTINCT alarm_type) AS type_count
FROM network_events e ASOF JOIN openings o ON o.equipment_id = e.equipment_id AND event_time >= storm_start
GROUP BY e.equipment_id, storm_start
HAVING alarm_rows >= 10
