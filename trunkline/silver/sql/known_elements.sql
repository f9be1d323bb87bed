SELECT *
FROM network_elements
WHERE element_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY element_id
    ORDER BY region_id IS NULL, updated_at DESC, region_id, hostname, ip_address, operational_status,
             element_type
) = 1
