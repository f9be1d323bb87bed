-- uses: timely_alarms
SELECT equipment_id, window_start, count(*) AS alarm_rows,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alarms
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM timely_alarms
    WHERE equipment_id IS NOT NULL
)
GROUP BY equipment_id, window_start
HAVING alarm_rows >= 10
