SELECT severity, report_date, count(*) FILTER (created_date::DATE = report_date) AS opened,
       count(*) FILTER (resolved_date::DATE = report_date) AS resolved,
       count(*) FILTER (
           created_date::DATE <= report_date AND coalesce(resolved_date::DATE > report_date, true)
       ) AS open_at_end
FROM (
    SELECT severity, created_date, resolved_date,
           unnest(generate_series(DATE '2023-08-01', DATE '2024-02-14', INTERVAL 1 DAY))::DATE AS report_date
    FROM trouble_tickets
    WHERE created_date <= coalesce(resolved_date, created_date)
)
GROUP BY ALL
