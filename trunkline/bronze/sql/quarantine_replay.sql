WITH bodies AS (
    SELECT sequence_number, NULL::BIGINT AS correction_id, body FROM alarm_messages
    UNION ALL SELECT sequence_number, correction_id, body FROM alarm_corrections),
texts AS (SELECT *, try(decode(body)) AS text FROM bodies),
objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts),
judged AS (
    SELECT *,
           CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try(to_timestamp((object ->> 'timestamp')::BIGINT))
                ELSE try_cast(object ->> 'timestamp' AS TIMESTAMPTZ) END AS time,
           CASE WHEN coalesce(octet_length(body), 0) = 0 THEN 'EMPTY'
                WHEN object IS NULL THEN 'MALFORMED'
                WHEN coalesce(object ->> 'alarm_id', '') = '' THEN 'NO_ALARM_ID'
                WHEN coalesce(object ->> 'equipment_id', '') = '' THEN 'NO_EQUIPMENT'
                WHEN time IS NULL THEN 'NO_TIME' END AS reason
    FROM objects),
deciding AS (
    SELECT *, CASE WHEN reason IS NULL THEN object END AS landed,
           first_value(reason) OVER (PARTITION BY sequence_number ORDER BY correction_id NULLS FIRST) AS first_reason
    FROM judged
    QUALIFY row_number() OVER (PARTITION BY sequence_number ORDER BY reason IS NOT NULL,
        CASE WHEN reason IS NULL THEN correction_id END NULLS FIRST, correction_id DESC NULLS LAST) = 1)
SELECT sequence_number,
       CASE WHEN first_reason IS NULL THEN 'ACCEPTED' WHEN reason IS NULL THEN 'REPLAYED' ELSE 'QUARANTINED' END AS outcome,
       correction_id, first_reason, reason AS last_reason, landed ->> 'alarm_id' AS alarm_id,
       landed ->> 'severity' AS severity, landed ->> 'alarm_type' AS alarm_type, landed ->> 'equipment_id' AS equipment_id,
       CASE WHEN reason IS NULL THEN time END AS event_time, landed ->> 'details' AS details,
       enqueued_time AS ingestion_time
FROM deciding JOIN alarm_messages USING (sequence_number)
