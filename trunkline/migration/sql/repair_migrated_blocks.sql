WITH copies AS (
    SELECT * EXCLUDE (is_source), count(*) FILTER (is_source) AS in_source, count(*) FILTER (NOT is_source) AS in_target
    FROM (SELECT *, true AS is_source FROM services UNION ALL SELECT *, false FROM migrated_services)
    GROUP BY ALL
)
SELECT service_id // 1000 - (service_id % 1000 < 0)::INT AS block_id,
       sum(in_target)::BIGINT AS rows_removed, sum(in_source)::BIGINT AS rows_copied
FROM copies
GROUP BY block_id
HAVING bool_or(in_source <> in_target)
