SELECT customer_id, customer_name, account_type,
       coalesce(s.total, 0) AS service_count, coalesce(s.active, 0) AS active_services,
       coalesce(t.total, 0) AS ticket_count, coalesce(t.critical, 0) AS critical_tickets, last_ticket_date,
       CASE WHEN t.critical > 5 THEN 'AT_RISK' WHEN t.total > 10 THEN 'NEEDS_ATTENTION' ELSE 'GOOD' END
           AS customer_health
FROM customers
LEFT JOIN (
    SELECT customer_id, count(*) AS total, count(*) FILTER (service_status = 'ACTIVE') AS active
    FROM services GROUP BY ALL
) s USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS total, count(*) FILTER (severity = 'CRITICAL') AS critical,
           max(created_date) AS last_ticket_date
    FROM trouble_tickets GROUP BY ALL
) t USING (customer_id)
