-- uses: network_inventory, outage_intervals
WITH days AS (
    SELECT day::DATE AS report_date, epoch_us(day) AS first, epoch_us(day + INTERVAL 1 DAY) AS last
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-07', INTERVAL 1 DAY) AS series (day)
),
pieces AS (
    SELECT equipment_id, report_date, greatest(epoch_us(outage_start), first) AS since,
           least(epoch_us(outage_end), last) AS until
    FROM outage_intervals JOIN days ON greatest(epoch_us(outage_start), first) < least(epoch_us(outage_end), last)
),
added AS (
    SELECT *, greatest(0, until - greatest(since, max(until) OVER (
        PARTITION BY equipment_id, report_date ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS micros
    FROM pieces
)
SELECT region_id, d.report_date, count(DISTINCT element_id) AS element_count,
       count(DISTINCT equipment_id) AS elements_down, coalesce(sum(micros), 0) / 1e6 AS down_seconds,
       1 - down_seconds / (86400 * element_count) AS availability
FROM (SELECT *, unnest((SELECT list(report_date) FROM days)) AS report_date FROM network_inventory) d
LEFT JOIN added a ON equipment_id = element_id::VARCHAR AND a.report_date = d.report_date
GROUP BY region_id, d.report_date
