-- uses: known_elements
SELECT element_id, region_id, hostname, ip_address, operational_status, element_type,
       (SELECT min(circuit_id) FROM circuits WHERE source_element_id = element_id) AS circuit_id,
       CASE operational_status WHEN 'ACTIVE' THEN 'AVAILABLE' WHEN 'MAINTENANCE' THEN 'LIMITED'
            ELSE 'UNAVAILABLE' END AS network_status,
       CASE list_count([hostname, ip_address]) WHEN 2 THEN 100 WHEN 1 THEN 80 ELSE 50 END
           AS data_quality_score,
       TIMESTAMPTZ '2024-02-15 00:00:00+00' AS last_updated
FROM known_elements
WHERE region_id IS NOT NULL
