-- uses: network_events_enriched
WITH readings AS (
    SELECT *, (alarm_value * 100)::BIGINT AS hundredths,
           median(hundredths) OVER (PARTITION BY equipment_id) AS middle
    FROM network_events_enriched
    WHERE equipment_id IS NOT NULL AND event_category = 'PERFORMANCE' AND alarm_value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY equipment_id) >= 10
),
spreads AS (
    SELECT *, median(abs(hundredths - middle)) OVER (PARTITION BY equipment_id) AS spread FROM readings
)
SELECT alarm_id, equipment_id, event_time, alarm_value, middle / 100 AS median_value,
       spread / 100 AS median_deviation
FROM spreads
WHERE spread > 0 AND abs(hundredths - middle) > 5 * spread
