SELECT ticket_id, created_date, source_element_id AS element_id
FROM trouble_tickets LEFT JOIN services USING (service_id) LEFT JOIN circuits USING (circuit_id)
