-- Rows repeating an earlier identical row: total rows minus distinct rows.
SELECT 'occurrence_bronze' AS table_name,
    CAST((SELECT count(*) FROM occurrence_bronze) - (SELECT count(*) FROM (SELECT DISTINCT * FROM occurrence_bronze)) AS BIGINT) AS duplicate_rows
UNION ALL SELECT 'checklist_bronze',
    (SELECT count(*) FROM checklist_bronze) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checklist_bronze))
UNION ALL SELECT 'api_pages',
    (SELECT count(*) FROM api_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_pages))
UNION ALL SELECT 'water_tube_csv',
    (SELECT count(*) FROM water_tube_csv) - (SELECT count(*) FROM (SELECT DISTINCT file_name, line FROM water_tube_csv))
UNION ALL SELECT 'color_test_csv',
    (SELECT count(*) FROM color_test_csv) - (SELECT count(*) FROM (SELECT DISTINCT file_name, line FROM color_test_csv))
UNION ALL SELECT 'interaction_csv',
    (SELECT count(*) FROM interaction_csv) - (SELECT count(*) FROM (SELECT DISTINCT file_name, line FROM interaction_csv))
