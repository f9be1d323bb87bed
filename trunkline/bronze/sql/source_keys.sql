SELECT 'network_elements' AS table_name, element_id AS key, region_id AS slice_by FROM network_elements
UNION ALL SELECT 'circuits', circuit_id, circuit_id FROM circuits
UNION ALL SELECT 'services', service_id, service_id FROM services
UNION ALL SELECT 'customers', customer_id, customer_id FROM customers
UNION ALL SELECT 'trouble_tickets', ticket_id, ticket_id FROM trouble_tickets
