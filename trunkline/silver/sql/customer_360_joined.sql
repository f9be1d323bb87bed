SELECT c.customer_id, customer_name, account_type,
       count(s.service_id) AS service_count, count(*) FILTER (service_status = 'ACTIVE') AS active_services,
       count(ticket_id) AS ticket_count, count(*) FILTER (severity = 'CRITICAL') AS critical_tickets,
       max(created_date) AS last_ticket_date,
       CASE WHEN critical_tickets > 5 THEN 'AT_RISK' WHEN ticket_count > 10 THEN 'NEEDS_ATTENTION'
            ELSE 'GOOD' END AS customer_health
FROM customers c
LEFT JOIN services s ON s.customer_id = c.customer_id
LEFT JOIN trouble_tickets t ON t.customer_id = c.customer_id
GROUP BY c.customer_id, customer_name, account_type
