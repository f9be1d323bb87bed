SELECT service_id, customer_id, revenue,
       dense_rank() OVER (PARTITION BY customer_id ORDER BY revenue DESC)::INT AS service_rank
FROM services JOIN customers USING (customer_id)
