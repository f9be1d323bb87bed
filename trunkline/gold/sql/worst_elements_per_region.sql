-- uses: network_performance_metrics
SELECT region_id,
       row_number() OVER (
           PARTITION BY region_id
           ORDER BY network_health_score, critical_alarms DESC, alarm_count DESC, element_id
       )::INT AS place,
       element_id, hostname, network_health_score, critical_alarms, alarm_count
FROM network_performance_metrics
QUALIFY place <= 10
