SELECT file_path, arrived_at, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS object
FROM (SELECT *, unnest(regexp_split_to_array(file_text, '\r?\n')) AS line FROM provisioning_files)
WHERE file_path LIKE '%.json' AND regexp_matches(line, '\S')
