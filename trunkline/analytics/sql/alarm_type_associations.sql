WITH items AS (
    SELECT DISTINCT (equipment_id, date_trunc('hour', event_time)) AS basket, alarm_type AS type
    FROM network_events
    WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL AND alarm_type IS NOT NULL
      AND severity IS DISTINCT FROM 'CLEARED'
),
premises AS (
    SELECT basket, type AS first_type, NULL AS second_type FROM items
    UNION ALL
    SELECT basket, a.type, b.type FROM items a JOIN items b USING (basket) WHERE a.type < b.type
),
rules AS (
    SELECT first_type, second_type, type AS then_type, count(*) AS basket_count, with_premises, with_type,
           (SELECT count(DISTINCT basket) FROM items) AS baskets
    FROM (SELECT *, count(*) OVER (PARTITION BY first_type, second_type) AS with_premises FROM premises)
    JOIN (SELECT *, count(*) OVER (PARTITION BY type) AS with_type FROM items) USING (basket)
    WHERE type <> first_type AND type IS DISTINCT FROM second_type
    GROUP BY first_type, second_type, type, with_premises, with_type
)
SELECT first_type, second_type, then_type, basket_count, basket_count / with_premises AS confidence,
       confidence / (with_type / baskets) AS lift
FROM rules
WHERE basket_count * 1000 >= baskets AND basket_count * 5 >= with_premises
