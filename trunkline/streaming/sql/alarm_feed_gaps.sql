WITH received AS (
    SELECT partition_id, sequence_number, arg_min(enqueued_time, delivery_id) AS enqueued_time
    FROM broker_deliveries GROUP BY ALL)
SELECT partition_id, lag(sequence_number) OVER feed + 1 AS first_missing, sequence_number - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       lag(enqueued_time) OVER feed AS enqueued_before, enqueued_time AS enqueued_after
FROM received
WINDOW feed AS (PARTITION BY partition_id ORDER BY sequence_number)
QUALIFY missing_count > 0
