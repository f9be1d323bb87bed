-- uses: ticket_elements
SELECT ticket_id, element_id, alarm_id, alarm_type, event_time AS alarm_time
FROM ticket_elements
LEFT JOIN (FROM network_events WHERE severity IS DISTINCT FROM 'CLEARED')
    ON equipment_id = element_id::VARCHAR
    AND event_time BETWEEN created_date - INTERVAL 2 HOURS AND created_date
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY event_time DESC, alarm_id, alarm_type) = 1
