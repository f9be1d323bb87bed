-- uses: network_performance_metrics
SELECT region_id, network_status, count(*) AS element_count, avg(network_health_score) AS avg_health_score,
       sum(critical_alarms)::BIGINT AS total_critical_alarms, sum(alarm_count)::BIGINT AS total_alarms
FROM network_performance_metrics
GROUP BY ALL
