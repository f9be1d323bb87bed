WITH states AS (
    SELECT *, change_type IS DISTINCT FROM 'DELETE' AS alive,
           coalesce(lag(alive) OVER along, false) AS was_alive,
           service_status IS DISTINCT FROM lag(service_status) OVER along
               OR service_price IS DISTINCT FROM lag(service_price) OVER along AS differs
    FROM (FROM services UNION ALL BY NAME SELECT DISTINCT * FROM service_changes)
    WINDOW along AS (PARTITION BY service_id ORDER BY change_id NULLS FIRST)
)
SELECT service_id, (count(*) FILTER (alive) OVER along)::INT AS version_no, service_status, service_price,
       changed_at AS valid_from, lead(changed_at) OVER along AS valid_to, valid_to IS NULL AS is_current
FROM states
WHERE alive <> was_alive OR (alive AND differs)
WINDOW along AS (PARTITION BY service_id ORDER BY change_id NULLS FIRST)
QUALIFY alive
