-- uses: outage_intervals
WITH months (billing_month, first, last) AS (
    VALUES (DATE '2024-01-01', epoch_us(TIMESTAMP '2024-01-01'), epoch_us(TIMESTAMP '2024-02-01')),
           (DATE '2024-02-01', epoch_us(TIMESTAMP '2024-02-01'), epoch_us(TIMESTAMP '2024-02-08'))
),
pieces AS (
    SELECT DISTINCT customer_id, billing_month, greatest(epoch_us(outage_start), first) AS since,
           least(epoch_us(outage_end), last) AS until
    FROM customers JOIN services USING (customer_id) JOIN circuits USING (circuit_id)
    JOIN outage_intervals ON equipment_id = source_element_id::VARCHAR
    JOIN months ON greatest(epoch_us(outage_start), first) < least(epoch_us(outage_end), last)
    WHERE service_status = 'ACTIVE'
),
marked AS (
    SELECT *, since > max(until) OVER (
        PARTITION BY customer_id, billing_month ORDER BY since, until
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM pieces
),
spells AS (
    SELECT customer_id, billing_month, spell, max(until) - min(since) AS micros
    FROM (
        SELECT *, count(*) FILTER (after_gap) OVER (
            PARTITION BY customer_id, billing_month ORDER BY since, until
        ) AS spell
        FROM marked
    )
    GROUP BY ALL
)
SELECT customer_id, billing_month, count(*) AS spell_count, sum(micros) / 1e6 AS down_seconds,
       max(micros) / 1e6 AS longest_seconds
FROM spells
GROUP BY ALL
