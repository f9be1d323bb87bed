SELECT equipment_id, alarm_type,
       first(severity ORDER BY event_time DESC, severity) FILTER (NOT clears) AS severity,
       max(event_time) FILTER (NOT clears) AS last_raised_at, max(event_time) FILTER (clears) AS last_cleared_at
FROM (SELECT *, severity IS NOT DISTINCT FROM 'CLEARED' AS clears FROM network_events)
WHERE equipment_id IS NOT NULL AND alarm_type IS NOT NULL AND event_time IS NOT NULL
GROUP BY equipment_id, alarm_type
HAVING last_raised_at > coalesce(last_cleared_at, '-infinity')
