SELECT service_id, customer_id, circuit_id, product_code, service_status, service_price, revenue,
       start_date, end_date, change_id AS last_change_id
FROM (FROM services UNION ALL BY NAME FROM service_changes)
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'DELETE'
