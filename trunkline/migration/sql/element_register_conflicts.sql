SELECT element_id, count(*) AS record_count,
       concat_ws(
           ',',
           CASE WHEN count(DISTINCT [region_id]) > 1 THEN 'region_id' END,
           CASE WHEN count(DISTINCT [hostname]) > 1 THEN 'hostname' END,
           CASE WHEN count(DISTINCT [ip_address]) > 1 THEN 'ip_address' END,
           CASE WHEN count(DISTINCT [operational_status]) > 1 THEN 'operational_status' END,
           CASE WHEN count(DISTINCT [element_type]) > 1 THEN 'element_type' END
       ) AS conflicting_columns,
       max(updated_at) AS last_edited,
       count(DISTINCT (region_id, hostname, ip_address, operational_status, element_type)) FILTER (recency = 1) > 1
           AS is_undecided
FROM (SELECT *, rank() OVER (PARTITION BY element_id ORDER BY updated_at DESC) AS recency FROM network_elements)
WHERE element_id IS NOT NULL
GROUP BY element_id
HAVING conflicting_columns <> ''
