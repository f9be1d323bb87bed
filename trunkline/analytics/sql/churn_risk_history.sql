WITH customer_months AS (
    SELECT customer_id,
           unnest(generate_series(DATE '2023-09-01', DATE '2024-02-01', INTERVAL 1 MONTH))::DATE AS as_of_date
    FROM customers
),
figures AS (
    SELECT c.customer_id, as_of_date, count(*) FILTER (severity = 'CRITICAL') AS critical_tickets,
           as_of_date - max(created_date)::DATE AS quiet_days,
           (
               SELECT count(*) FROM services s
               WHERE s.customer_id = c.customer_id AND start_date <= as_of_date
                 AND coalesce(end_date > as_of_date, true)
           ) AS services_running
    FROM customer_months c
    LEFT JOIN trouble_tickets t ON t.customer_id = c.customer_id AND created_date::DATE < as_of_date
    GROUP BY c.customer_id, as_of_date
)
SELECT customer_id, as_of_date, critical_tickets, services_running,
       CASE WHEN critical_tickets > 3 AND quiet_days < 30 THEN 'HIGH' WHEN services_running < 2 THEN 'MEDIUM'
            ELSE 'LOW' END AS churn_risk_score,
       lag(churn_risk_score) OVER (PARTITION BY customer_id ORDER BY as_of_date) AS previous_risk_score
FROM figures
