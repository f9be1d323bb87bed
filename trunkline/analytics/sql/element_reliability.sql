-- uses: network_inventory, outage_intervals
WITH pieces AS (
    SELECT equipment_id, epoch_us(greatest(outage_start, TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS since,
           epoch_us(least(outage_end, TIMESTAMPTZ '2024-02-08 00:00:00+00')) AS until
    FROM outage_intervals
    WHERE since < until
),
chained AS (
    SELECT *, max(until) OVER (
        PARTITION BY equipment_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM pieces
),
totals AS (
    SELECT element_id, region_id, element_type,
           count(since) FILTER (reached IS NULL OR since > reached) AS failure_count,
           sum(greatest(0, until - greatest(since, reached))) AS down, 38 * 86400000000 - down AS up
    FROM network_inventory LEFT JOIN chained ON equipment_id = element_id::VARCHAR
    GROUP BY element_id, region_id, element_type
)
SELECT element_id, region_id, element_type, failure_count, down / 1e6 AS down_seconds,
       up / (up + down) AS availability, down / 1e6 / nullif(failure_count, 0) AS mean_seconds_to_repair,
       up / 1e6 / nullif(failure_count, 0) AS mean_seconds_between_failures
FROM totals
