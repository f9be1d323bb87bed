-- uses: reconcile_cells
SELECT column_name,
       (SELECT count(*) FROM services) AS source_rows,
       (SELECT count(*) FROM migrated_services) AS target_rows,
       (SELECT count(*) FROM services) - s.value AS source_nulls,
       (SELECT count(*) FROM migrated_services) - t.value AS target_nulls,
       (SELECT count(*) FROM reconcile_cells c WHERE c.column_name = s.column_name AND differs)
           AS differing_rows
FROM (SELECT count(COLUMNS(*)) FROM services) UNPIVOT (value FOR column_name IN (*)) s
JOIN (SELECT count(COLUMNS(*)) FROM migrated_services) UNPIVOT (value FOR column_name IN (*)) t
    USING (column_name)
