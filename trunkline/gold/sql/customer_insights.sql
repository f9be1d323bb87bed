-- uses: customer_360
WITH per_service AS (
    SELECT c.*, service_price::DECIMAL(18, 2) * active_services::DECIMAL(20, 0) AS monthly,
           dense_rank() OVER (PARTITION BY c.customer_id ORDER BY revenue DESC) AS service_rank
    FROM customer_360 c LEFT JOIN services s ON s.customer_id = c.customer_id
)
SELECT customer_id, customer_name, account_type, customer_health,
       CASE WHEN critical_tickets > 3 AND DATE '2024-02-15' - last_ticket_date::DATE < 30 THEN 'HIGH'
            WHEN active_services < 2 THEN 'MEDIUM' ELSE 'LOW' END AS churn_risk_score,
       CASE WHEN customer_health <> 'GOOD' THEN 'LOW' WHEN active_services < 3 THEN 'HIGH'
            ELSE 'MEDIUM' END AS upsell_opportunity,
       sum(monthly) AS total_monthly_revenue, service_count AS total_services,
       active_services AS total_active_services, avg(monthly) AS avg_monthly_revenue,
       max(service_rank)::INT AS top_service_rank, sum(monthly * 12) AS customer_lifetime_value
FROM per_service
GROUP BY ALL
