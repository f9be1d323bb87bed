WITH texts AS (SELECT *, try(decode(body)) AS text FROM alarm_messages),
objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts)
SELECT sequence_number, object ->> 'alarm_id' AS alarm_id, object ->> 'severity' AS severity,
       object ->> 'alarm_type' AS alarm_type, object ->> 'equipment_id' AS equipment_id,
       CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try(to_timestamp((object ->> 'timestamp')::BIGINT))
            ELSE try_cast(object ->> 'timestamp' AS TIMESTAMPTZ) END AS event_time,
       object ->> 'details' AS details, enqueued_time AS ingestion_time,
       enqueued_time::DATE AS ingestion_date, object IS NOT NULL AS is_object,
       octet_length(body) AS body_size
FROM objects
