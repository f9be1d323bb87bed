SELECT created_date::DATE AS ticket_date, severity, count(*) AS ticket_count,
       count(DISTINCT customer_id) AS customer_count
FROM trouble_tickets
GROUP BY ALL
