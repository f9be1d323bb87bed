SELECT sha256(file_bytes) AS sha256, octet_length(file_bytes) AS size_bytes, count(*) AS file_count,
       first(file_path ORDER BY modified_at, file_path) AS kept_path,
       size_bytes * (file_count - 1) AS redundant_bytes
FROM device_files
GROUP BY file_bytes
HAVING file_count > 1
