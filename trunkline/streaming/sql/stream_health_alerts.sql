-- uses: decoded_messages, network_inventory
WITH scored AS (
    SELECT sequence_number, element_id, count(alarm_id) OVER so_far AS alarm_count,
           count(*) FILTER (severity = 'CRITICAL') OVER so_far AS critical_alarms,
           CASE WHEN critical_alarms > 5 THEN 0 WHEN alarm_count > 20 THEN 25 WHEN alarm_count > 10 THEN 50
                WHEN alarm_count > 5 THEN 75 ELSE 100 END AS new_score
    FROM decoded_messages JOIN network_inventory ON equipment_id = element_id::VARCHAR
    WINDOW so_far AS (PARTITION BY element_id ORDER BY sequence_number)
)
SELECT sequence_number, element_id, alarm_count, critical_alarms,
       lag(new_score, 1, 100) OVER (PARTITION BY element_id ORDER BY sequence_number) AS old_score, new_score
FROM scored
QUALIFY old_score <> new_score
