SELECT equipment_id, count(*) AS estimated_rows,
       row_number() OVER (ORDER BY count(*) DESC, equipment_id)::INT AS place
FROM network_events
WHERE equipment_id IS NOT NULL
GROUP BY equipment_id
QUALIFY place <= 100
