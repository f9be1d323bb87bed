WITH signals AS (
    SELECT equipment_id, alarm_type, event_time, severity IS NOT DISTINCT FROM 'CLEARED' AS clears,
           count(*) FILTER (clears) OVER (
               PARTITION BY equipment_id, alarm_type ORDER BY event_time, clears
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_clears
    FROM network_events
    WHERE alarm_type IN ('LINK_DOWN', 'INTERFACE_DOWN')
      AND equipment_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT equipment_id, alarm_type, min(event_time) AS outage_start,
       max(event_time) FILTER (clears) AS outage_end, count(*) FILTER (NOT clears) AS raise_count
FROM signals
GROUP BY equipment_id, alarm_type, earlier_clears
HAVING raise_count > 0
