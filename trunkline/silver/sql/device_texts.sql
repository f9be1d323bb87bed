SELECT file_path, modified_at, decode(file_bytes, 'replace') AS text
FROM device_files
WHERE file_path LIKE 'syslog/%' OR file_path LIKE 'config/%'
