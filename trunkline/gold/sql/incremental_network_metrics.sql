-- uses: network_performance_metrics, decoded_messages
WITH alarms AS (
    SELECT *,
           CASE WHEN alarm_type IN ('LINK_DOWN', 'INTERFACE_DOWN') THEN 'CONNECTIVITY'
                WHEN alarm_type IN ('CPU_UTILIZATION', 'MEMORY_UTILIZATION') THEN 'PERFORMANCE'
                WHEN alarm_type IN ('AUTH_FAILURE', 'ACCESS_VIOLATION') THEN 'SECURITY'
                ELSE 'OTHER' END AS category,
           try_cast(try(details ->> '$.alarm_value') AS DECIMAL(12, 2)) AS reading
    FROM (FROM network_events UNION ALL BY NAME FROM decoded_messages)
),
earlier AS (
    SELECT element_id, hostname, network_status, region_id, network_health_score AS previous_health_score
    FROM network_performance_metrics
)
SELECT element_id, hostname, network_status, region_id,
       count(alarm_id) AS alarm_count, count(*) FILTER (severity = 'CRITICAL') AS critical_alarms,
       avg(reading) FILTER (category = 'PERFORMANCE') AS avg_performance_value,
       max(event_time) AS last_event_time, count(DISTINCT category) AS event_category_count,
       CASE WHEN critical_alarms > 5 THEN 0 WHEN alarm_count > 20 THEN 25 WHEN alarm_count > 10 THEN 50
            WHEN alarm_count > 5 THEN 75 ELSE 100 END AS network_health_score,
       previous_health_score
FROM earlier LEFT JOIN alarms ON equipment_id = element_id::VARCHAR
GROUP BY element_id, hostname, network_status, region_id, previous_health_score
