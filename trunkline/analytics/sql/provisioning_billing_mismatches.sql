-- uses: provisioning_json_events, provisioning_xml_events
WITH provisioned AS (
    SELECT service_id, order_id, event_time AS completed_at,
           CASE order_type WHEN 'ACTIVATE' THEN 'ACTIVE' WHEN 'SUSPEND' THEN 'SUSPENDED'
                WHEN 'DISCONNECT' THEN 'TERMINATED' END AS provisioned_status
    FROM (FROM provisioning_json_events UNION ALL BY NAME FROM provisioning_xml_events)
    WHERE NOT quarantined AND stage = 'COMPLETED' AND provisioned_status IS NOT NULL
      AND service_id IS NOT NULL AND order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY event_time DESC, order_id DESC, provisioned_status) = 1
)
SELECT p.service_id, customer_id,
       CASE WHEN s.service_id IS NULL THEN 'UNKNOWN_SERVICE' WHEN provisioned_status = 'ACTIVE' THEN 'NOT_BILLED'
            WHEN service_status = 'ACTIVE' THEN 'BILLED_WHILE_OFF' ELSE 'WRONG_STATUS' END AS finding,
       service_status, provisioned_status, order_id, completed_at, service_price
FROM provisioned p LEFT JOIN services s ON s.service_id = p.service_id
WHERE service_status IS DISTINCT FROM provisioned_status
