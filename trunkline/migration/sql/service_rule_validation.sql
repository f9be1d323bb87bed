SELECT *, count(*) OVER (PARTITION BY service_id)::INT AS rules_broken
FROM (
    SELECT service_id, 'NO_CUSTOMER' AS rule_name FROM services ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT service_id, 'BAD_STATUS' FROM services
    WHERE service_status IS NULL OR service_status NOT IN ('ACTIVE', 'PENDING', 'SUSPENDED', 'TERMINATED')
    UNION ALL
    SELECT service_id, 'BAD_PRICE' FROM services WHERE service_price IS NULL OR service_price < 0
    UNION ALL
    SELECT service_id, 'BAD_DATES' FROM services WHERE start_date IS NULL OR end_date < start_date
)
