SELECT alarm_id, equipment_id, event_time, lag(alarm_id) OVER along AS previous_alarm_id,
       lag(event_time) OVER along AS previous_event_time,
       (epoch_us(event_time) - epoch_us(previous_event_time)) / 1e6 AS gap_seconds
FROM network_events
WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL
WINDOW along AS (PARTITION BY equipment_id ORDER BY event_time, alarm_id)
