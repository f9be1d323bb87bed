-- uses: provisioning_json_events, provisioning_xml_events
SELECT order_id, min(event_time) FILTER (stage = 'RECEIVED') AS received_at,
       min(event_time) FILTER (stage IN ('COMPLETED', 'FAILED')) AS finished_at,
       coalesce(
           first(stage ORDER BY event_time, stage DESC) FILTER (stage IN ('COMPLETED', 'FAILED')), 'OPEN'
       ) AS outcome,
       (epoch_us(finished_at) - epoch_us(received_at)) / 1e6 AS lead_seconds,
       count(DISTINCT event_id) AS event_count
FROM (FROM provisioning_json_events UNION ALL BY NAME FROM provisioning_xml_events)
WHERE NOT quarantined AND order_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY order_id
