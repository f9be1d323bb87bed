-- uses: source_tables, source_keys
SELECT s.table_name, slice_no::INT AS slice_no, count(k.table_name) AS row_count,
       min(key) AS min_key, max(key) AS max_key
FROM (SELECT table_name, slices, unnest(range(slices)) AS slice_no FROM source_tables) s
LEFT JOIN source_keys k
    ON k.table_name = s.table_name AND slice_no = coalesce((slice_by % slices + slices) % slices, 0)
GROUP BY ALL
