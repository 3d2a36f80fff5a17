SELECT 'occurrence_bronze' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 27 AS column_count FROM occurrence_bronze
UNION ALL SELECT 'checklist_bronze', count(*), 16 FROM checklist_bronze
UNION ALL SELECT 'api_pages', count(*), 11 FROM api_pages
UNION ALL SELECT 'water_tube_csv', count(*), 3 FROM water_tube_csv
UNION ALL SELECT 'color_test_csv', count(*), 3 FROM color_test_csv
UNION ALL SELECT 'interaction_csv', count(*), 3 FROM interaction_csv
