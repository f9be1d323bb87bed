SELECT t.copy_no, t.service_id, column_name, column_index,
       (to_json(s) ->> column_name) IS DISTINCT FROM (to_json(t) ->> column_name) AS differs
FROM (SELECT *, row_number() OVER () AS copy_no FROM migrated_services) t
JOIN services s ON s.service_id = t.service_id
JOIN duckdb_columns() ON table_name = 'services'
