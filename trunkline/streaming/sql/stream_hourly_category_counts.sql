-- uses: timely_alarms
SELECT date_trunc('hour', event_time) AS hour_start, event_category,
       count(DISTINCT alarm_id) AS distinct_alarms,
       count(DISTINCT alarm_id) FILTER (severity = 'CRITICAL') AS distinct_critical
FROM timely_alarms
GROUP BY ALL
