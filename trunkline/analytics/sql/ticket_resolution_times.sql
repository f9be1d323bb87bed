SELECT date_trunc('month', created_date)::DATE AS ticket_month, account_type, severity,
       count(*) AS ticket_count, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM (SELECT *, (epoch_us(resolved_date) - epoch_us(created_date)) / 3.6e9 AS hours FROM trouble_tickets)
LEFT JOIN customers USING (customer_id)
WHERE hours >= 0
GROUP BY ALL
