SELECT ticket_id, lag(ticket_id) OVER alike AS repeated_ticket_id, customer_id, service_id,
       (epoch_us(created_date) - lag(epoch_us(created_date)) OVER alike) / 1e6 AS gap_seconds
FROM trouble_tickets
WHERE customer_id IS NOT NULL AND created_date IS NOT NULL AND ticket_text <> ''
WINDOW alike AS (PARTITION BY customer_id, service_id, ticket_text ORDER BY created_date, ticket_id)
QUALIFY gap_seconds <= 3600
