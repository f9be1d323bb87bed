-- uses: ticket_elements, timely_alarms
SELECT ticket_id, t.element_id, count(*) AS alarm_rows, min(event_time) AS first_alarm_time,
       max(event_time) AS last_alarm_time
FROM ticket_elements t
JOIN timely_alarms ON equipment_id = t.element_id::VARCHAR
WHERE severity = 'CRITICAL'
  AND event_time BETWEEN created_date - INTERVAL 60 MINUTES AND created_date + INTERVAL 15 MINUTES
GROUP BY ALL
