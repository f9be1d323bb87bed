WITH fresh AS (FROM services WHERE updated_at > TIMESTAMPTZ '2024-02-08 00:00:00+00')
SELECT *, true AS pulled FROM fresh
UNION ALL
SELECT *, false FROM migrated_services ANTI JOIN fresh USING (service_id)
