WITH aged AS (
    SELECT product_code, coalesce(end_date < DATE '2024-02-15', false) AS has_ended,
           (CASE WHEN has_ended THEN end_date ELSE DATE '2024-02-15' END - start_date) // 30 AS last_period
    FROM services
    WHERE start_date < DATE '2024-02-15' AND (end_date IS NULL OR end_date >= start_date)),
periods AS (
    SELECT product_code, period_no::INT AS period_no, count(*) AS at_risk,
           count(*) FILTER (period_no = last_period AND has_ended) AS ended,
           count(*) FILTER (period_no = last_period AND NOT has_ended) AS still_running
    FROM (SELECT *, unnest(range(last_period + 1)) AS period_no FROM aged) GROUP BY ALL),
curves AS (SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY product_code ORDER BY period_no) AS survival FROM periods)
SELECT *, sum(survival) OVER (PARTITION BY product_code ORDER BY period_no) AS expected_periods FROM curves
