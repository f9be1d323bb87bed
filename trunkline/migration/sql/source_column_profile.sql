WITH cells AS (
    SELECT 'network_elements' AS table_name, to_json(t) AS cells FROM network_elements t
    UNION ALL SELECT 'circuits', to_json(t) FROM circuits t
    UNION ALL SELECT 'services', to_json(t) FROM services t
    UNION ALL SELECT 'customers', to_json(t) FROM customers t
    UNION ALL SELECT 'trouble_tickets', to_json(t) FROM trouble_tickets t
),
column_values AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, cells, cells ->> column_name AS value
    FROM duckdb_columns() LEFT JOIN cells USING (table_name)
    WHERE table_name IN ('network_elements', 'circuits', 'services', 'customers', 'trouble_tickets')
)
SELECT table_name, column_name, count(cells) AS row_count, count(cells) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empty_count,
       CASE WHEN is_text THEN count(*) FILTER (value LIKE ' %' OR value LIKE '% ') END AS padded_count,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM column_values
GROUP BY table_name, column_name, is_text
