-- uses: known_elements
WITH texts AS (
    SELECT *, try(decode(body)) AS text FROM broker_deliveries
    QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY partition_id, sequence_number)),
objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts)
SELECT partition_id, sequence_number, delivery_id, enqueued_time AS ingestion_time, object ->> 'alarm_id' AS alarm_id,
       object ->> 'severity' AS severity, object ->> 'equipment_id' AS equipment_id,
       CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try(to_timestamp((object ->> 'timestamp')::BIGINT))
            ELSE try_cast(object ->> 'timestamp' AS TIMESTAMPTZ) END AS event_time,
       element_id, region_id,
       CASE WHEN (object ->> 'alarm_type') IN ('LINK_DOWN', 'INTERFACE_DOWN') THEN 'CONNECTIVITY'
            WHEN (object ->> 'alarm_type') IN ('CPU_UTILIZATION', 'MEMORY_UTILIZATION') THEN 'PERFORMANCE'
            WHEN (object ->> 'alarm_type') IN ('AUTH_FAILURE', 'ACCESS_VIOLATION') THEN 'SECURITY'
            ELSE 'OTHER' END AS event_category
FROM objects LEFT JOIN known_elements ON (object ->> 'equipment_id') = element_id::VARCHAR
