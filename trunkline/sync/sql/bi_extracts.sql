-- uses: network_performance_metrics, customer_insights, operational_region_day, operational_ticket_day
WITH extract_rows AS (
    SELECT 'network_performance_metrics' AS extract_name, to_json(t) AS cells, alarm_count AS control
    FROM network_performance_metrics t
    UNION ALL SELECT 'customer_insights', to_json(t), total_services FROM customer_insights t
    UNION ALL SELECT 'operational_region_day', to_json(t), alarm_rows FROM operational_region_day t
    UNION ALL SELECT 'operational_ticket_day', to_json(t), ticket_count FROM operational_ticket_day t
),
figures AS (
    SELECT extract_name, count(cells) AS row_count,
           coalesce(sum(len(json_keys(cells)) - list_count(cells ->> '$.*')), 0)::BIGINT AS null_cells,
           coalesce(sum(control), 0)::BIGINT AS control_total
    FROM (
        VALUES ('network_performance_metrics'), ('customer_insights'), ('operational_region_day'),
               ('operational_ticket_day')
    ) AS extracts (extract_name)
    LEFT JOIN extract_rows USING (extract_name)
    GROUP BY ALL
)
SELECT extract_name, unnest(['parquet', 'csv']) AS file_format, row_count, null_cells, control_total
FROM figures
