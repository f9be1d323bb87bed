WITH records AS (
    SELECT customer_id, NULL AS price,
           8 + (churned IS NOT NULL)::INT
           + strlen(concat(customer_name, account_type, contact_email, contact_phone, postal_code, source_system))
               AS bytes
    FROM customers
    UNION ALL
    SELECT customer_id, CASE WHEN service_status = 'ACTIVE' THEN service_price END,
           8 * list_count([service_id, customer_id, circuit_id, service_price, revenue, epoch_us(updated_at)])
           + 4 * list_count([start_date, end_date]) + strlen(concat(product_code, service_status))
    FROM services
    UNION ALL
    SELECT customer_id, NULL,
           8 * list_count([ticket_id, customer_id, service_id]) + 8 * list_count([created_date, resolved_date])
           + strlen(concat(severity, ticket_text))
    FROM trouble_tickets
),
loads AS (
    SELECT customer_id, coalesce(sum(price), 0)::DECIMAL(38, 2) AS monthly_price, count(*) AS row_count,
           sum(bytes)::BIGINT AS raw_bytes
    FROM records SEMI JOIN customers USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id,
       (1 + (sum(raw_bytes) OVER (ORDER BY monthly_price, customer_id) - raw_bytes) * 10 // sum(raw_bytes) OVER ())::INT
           AS wave_no,
       monthly_price, row_count, raw_bytes
FROM loads
