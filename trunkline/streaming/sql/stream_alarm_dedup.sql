SELECT alarm_id, severity, alarm_type, equipment_id, event_time, ingestion_time
FROM network_events
QUALIFY alarm_id IS NULL OR coalesce(
    ingestion_time - INTERVAL 24 HOURS > lag(ingestion_time) OVER (
        PARTITION BY alarm_id ORDER BY ingestion_time, event_time, severity, alarm_type, equipment_id
    ),
    true
)
