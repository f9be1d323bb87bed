-- uses: network_performance_metrics
SELECT element_id AS cmdb_id, hostname AS name, 'Network Device' AS class,
       network_status AS operational_status, region_id AS location, network_health_score AS health_score,
       TIMESTAMPTZ '2024-02-15 00:00:00+00' AS last_updated,
       CASE WHEN hostname <> '' THEN 201 ELSE 400 END AS response_status, response_status = 201 AS delivered
FROM network_performance_metrics
