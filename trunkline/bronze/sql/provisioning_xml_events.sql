-- DuckDB has no XML parser. These patterns cover the layout that the provisioning system writes, where a
-- broken file is one that was cut off.
WITH files AS (
    SELECT *, regexp_matches(file_text, '</provisioning>\s*$') AS complete
    FROM provisioning_files WHERE file_path LIKE '%.xml'
),
elements AS (
    SELECT file_path, unnest(regexp_extract_all(file_text, '(?s)<event[ >].*?</event>')) AS element
    FROM files WHERE complete
),
events AS (
    SELECT file_path, element,
           map_from_entries(list_transform(
               ['order_id', 'service_id', 'stage', 'event_time', 'remark'],
               lambda tag: (tag, trim(regexp_extract_all(element, '<' || tag || '>([^<]*)', 1)[1]))
           )) AS child
    FROM elements
)
SELECT file_path, trim(regexp_extract_all(element, ' event_id="([^"]*)', 1)[1]) AS event_id,
       try_cast(child['order_id'] AS BIGINT) AS order_id,
       try_cast(child['service_id'] AS BIGINT) AS service_id,
       trim(regexp_extract_all(element, ' order_type="([^"]*)', 1)[1]) AS order_type,
       child['stage'] AS stage, try_cast(child['event_time'] AS TIMESTAMPTZ) AS event_time,
       (child['remark']).replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
           .replace('&amp;', '&') AS remark,
       len(regexp_extract_all(element, '<resource[ />]'))::INT AS resource_count,
       (order_id IS NULL AND child['order_id'] IS NOT NULL)
           OR (service_id IS NULL AND child['service_id'] IS NOT NULL)
           OR (event_time IS NULL AND child['event_time'] IS NOT NULL) AS quarantined
FROM events
UNION ALL BY NAME
SELECT file_path, true AS quarantined FROM files WHERE NOT complete
