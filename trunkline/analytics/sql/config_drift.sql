-- uses: device_texts
WITH backups AS (
    SELECT file_path, split_part(file_path, '/', 2) AS equipment_id, modified_at,
           string_split(text, chr(10))
               .list_transform(lambda line: trim(line, ' ' || chr(9) || chr(13)))
               .list_filter(lambda line: line <> '' AND line NOT LIKE '!%')
               .list_distinct() AS settings
    FROM device_texts
    WHERE regexp_full_match(file_path, 'config/[^/]+/[^/]+')
)
SELECT file_path, equipment_id, modified_at, lag(file_path) OVER along AS previous_path,
       (len(settings) - len(list_intersect(settings, lag(settings) OVER along)))::INT AS lines_added,
       (len(lag(settings) OVER along) - len(settings) + lines_added)::INT AS lines_removed
FROM backups
WINDOW along AS (PARTITION BY equipment_id ORDER BY modified_at, file_path)
QUALIFY previous_path IS NOT NULL
