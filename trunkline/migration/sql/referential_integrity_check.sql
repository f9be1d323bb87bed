WITH element_ids AS (SELECT list(element_id::VARCHAR) FROM network_elements),
customer_ids AS (SELECT list(customer_id::VARCHAR) FROM customers),
links (child_table, child_column, keys, parent_keys) AS (
    SELECT 'circuits', 'source_element_id', list(source_element_id::VARCHAR), (FROM element_ids) FROM circuits
    UNION ALL
    SELECT 'circuits', 'target_element_id', list(target_element_id::VARCHAR), (FROM element_ids) FROM circuits
    UNION ALL
    SELECT 'network_events', 'equipment_id', list(equipment_id), (FROM element_ids) FROM network_events
    UNION ALL
    SELECT 'services', 'customer_id', list(customer_id::VARCHAR), (FROM customer_ids) FROM services
    UNION ALL
    SELECT 'trouble_tickets', 'customer_id', list(customer_id::VARCHAR), (FROM customer_ids)
    FROM trouble_tickets
    UNION ALL
    SELECT 'services', 'circuit_id', list(circuit_id::VARCHAR),
           (SELECT list(c.circuit_id::VARCHAR) FROM circuits c)
    FROM services
    UNION ALL
    SELECT 'trouble_tickets', 'service_id', list(service_id::VARCHAR),
           (SELECT list(s.service_id::VARCHAR) FROM services s)
    FROM trouble_tickets
),
orphans AS (
    SELECT child_table, child_column, count(key) AS orphan_rows, count(DISTINCT key) AS orphan_keys
    FROM (SELECT child_table, child_column, unnest(keys) AS key FROM links)
    ANTI JOIN (SELECT child_table, child_column, unnest(parent_keys) AS key FROM links)
        USING (child_table, child_column, key)
    GROUP BY ALL
)
SELECT child_table, child_column, coalesce(len(keys), 0) AS row_count,
       coalesce(len(keys) - list_count(keys), 0) AS null_count,
       coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_keys, 0) AS orphan_keys
FROM links LEFT JOIN orphans USING (child_table, child_column)
