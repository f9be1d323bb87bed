-- uses: customer_insights, network_performance_metrics
WITH circuit_health AS (
    SELECT circuit_id, least(s.network_health_score, t.network_health_score) AS score
    FROM circuits
    LEFT JOIN network_performance_metrics s ON s.element_id = source_element_id
    LEFT JOIN network_performance_metrics t ON t.element_id = target_element_id
)
SELECT customer_id, churn_risk_score, count(*) AS services_at_risk,
       sum(coalesce(service_price, 0)) AS price_at_risk, min(score) AS worst_health_score
FROM customer_insights JOIN services USING (customer_id) JOIN circuit_health USING (circuit_id)
WHERE service_status = 'ACTIVE' AND score <= 25
GROUP BY ALL
