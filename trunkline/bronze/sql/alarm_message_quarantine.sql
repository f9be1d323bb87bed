-- uses: decoded_messages
SELECT sequence_number, ingestion_time AS enqueued_time,
       CASE WHEN coalesce(body_size, 0) = 0 THEN 'EMPTY'
            WHEN NOT is_object THEN 'MALFORMED'
            WHEN coalesce(alarm_id, '') = '' THEN 'NO_ALARM_ID'
            WHEN coalesce(equipment_id, '') = '' THEN 'NO_EQUIPMENT'
            WHEN event_time IS NULL THEN 'NO_TIME' END AS reason,
       body_size
FROM decoded_messages
WHERE reason IS NOT NULL
