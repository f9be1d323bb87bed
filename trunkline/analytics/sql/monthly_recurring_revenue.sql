WITH service_months AS (
    SELECT *,
           unnest(generate_series(DATE '2019-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM services
    WHERE start_date <= coalesce(end_date, start_date)
)
SELECT product_code, month_start, count(*) FILTER (running) AS services_running,
       coalesce(sum(service_price) FILTER (running), 0) AS recurring_revenue,
       coalesce(sum(service_price) FILTER (date_trunc('month', start_date) = month_start), 0) AS revenue_won,
       coalesce(sum(service_price) FILTER (date_trunc('month', end_date) = month_start), 0) AS revenue_lost
FROM (
    SELECT *,
           start_date <= last_day(month_start) AND coalesce(end_date > last_day(month_start), true) AS running
    FROM service_months
)
GROUP BY ALL
