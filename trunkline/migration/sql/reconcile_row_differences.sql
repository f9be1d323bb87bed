-- uses: reconcile_cells
WITH changes AS (
    SELECT service_id, string_agg(column_name, ',' ORDER BY column_index) AS changed_columns
    FROM (SELECT DISTINCT service_id, column_name, column_index FROM reconcile_cells WHERE differs)
    GROUP BY ALL
)
SELECT service_id,
       CASE WHEN copies IS NULL THEN 'MISSING' WHEN in_source IS NULL THEN 'EXTRA'
            WHEN copies > 1 THEN 'DOUBLED' WHEN changed_columns IS NOT NULL THEN 'CHANGED' END AS finding,
       coalesce(copies, 0) AS target_rows, changed_columns
FROM (SELECT service_id, true AS in_source FROM services)
FULL JOIN (SELECT service_id, count(*) AS copies FROM migrated_services GROUP BY ALL) USING (service_id)
LEFT JOIN changes USING (service_id)
WHERE finding IS NOT NULL
