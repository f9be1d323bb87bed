-- uses: known_elements
SELECT alarm_id, severity, alarm_type, equipment_id, event_time, ingestion_time,
       element_id, region_id, hostname, operational_status,
       CASE WHEN alarm_type IN ('LINK_DOWN', 'INTERFACE_DOWN') THEN 'CONNECTIVITY'
            WHEN alarm_type IN ('CPU_UTILIZATION', 'MEMORY_UTILIZATION') THEN 'PERFORMANCE'
            WHEN alarm_type IN ('AUTH_FAILURE', 'ACCESS_VIOLATION') THEN 'SECURITY'
            ELSE 'OTHER' END AS event_category,
       try_cast(try(details ->> '$.alarm_value') AS DECIMAL(12, 2)) AS alarm_value
FROM network_events LEFT JOIN known_elements ON equipment_id = element_id::VARCHAR
