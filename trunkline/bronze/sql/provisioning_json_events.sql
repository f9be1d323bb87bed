-- uses: provisioning_json_lines
SELECT file_path, object ->> 'event_id' AS event_id,
       try_cast(object ->> 'order_id' AS BIGINT) AS order_id,
       try_cast(object ->> 'service_id' AS BIGINT) AS service_id,
       object ->> 'order_type' AS order_type, object ->> 'stage' AS stage,
       try_cast(object ->> 'event_time' AS TIMESTAMPTZ) AS event_time,
       coalesce(json_array_length(object, '$.resources'), 0)::INT AS resource_count,
       object IS NULL
           OR (order_id IS NULL AND (object ->> 'order_id') IS NOT NULL)
           OR (service_id IS NULL AND (object ->> 'service_id') IS NOT NULL)
           OR (event_time IS NULL AND (object ->> 'event_time') IS NOT NULL)
           OR coalesce(json_type(object, '$.resources'), 'NULL') NOT IN ('ARRAY', 'NULL') AS quarantined
FROM provisioning_json_lines
