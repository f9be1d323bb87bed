SELECT alarm_id, equipment_id, event_time, count(*) OVER last_day AS alarms_24h,
       count(*) FILTER (severity = 'CRITICAL') OVER last_day AS critical_24h
FROM network_events
WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL
WINDOW last_day AS (
    PARTITION BY equipment_id ORDER BY event_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW
)
