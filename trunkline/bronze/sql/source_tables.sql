SELECT *
FROM (
    VALUES ('network_elements', 100), ('circuits', 100), ('services', 50), ('customers', 50),
           ('trouble_tickets', 50)
) AS tables (table_name, slices)
