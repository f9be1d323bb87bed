WITH states AS (
    FROM services
    UNION ALL BY NAME
    SELECT * RENAME (changed_at AS updated_at) FROM service_changes
    WHERE changed_at < TIMESTAMPTZ '2024-02-20 00:00:00+00'
)
SELECT * EXCLUDE (change_id, change_type)
FROM states
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'DELETE'
