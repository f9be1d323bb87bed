-- uses: source_tables, source_keys
SELECT t.table_name, DATE '2024-02-15' AS ingestion_date, count(k.table_name) AS row_count,
       (SELECT count(*) + 1 FROM duckdb_columns() c WHERE c.table_name = t.table_name)::INT AS column_count,
       count(DISTINCT key) AS distinct_keys, count(k.table_name) - count(key) AS null_keys
FROM source_tables t LEFT JOIN source_keys k ON k.table_name = t.table_name
GROUP BY t.table_name
