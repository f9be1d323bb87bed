-- uses: provisioning_json_lines
WITH members AS (
    SELECT file_path, arrived_at, member.key AS member_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM provisioning_json_lines, json_each(object) AS member
)
SELECT member_name, json_type, count(*) AS record_count, count(DISTINCT file_path) AS file_count,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       count(nullif(json_type, 'null')) OVER (PARTITION BY member_name) > 1 AS type_conflict
FROM members
GROUP BY member_name, json_type
