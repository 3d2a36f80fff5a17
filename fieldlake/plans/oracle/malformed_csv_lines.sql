WITH counted AS (
    SELECT 'water_tube_csv' AS table_name, file_name, line_no,
        len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS field_count, 12 AS expected_count
    FROM water_tube_csv
    UNION ALL
    SELECT 'color_test_csv', c.file_name, c.line_no,
        len(regexp_extract_all(',' || c.line, ',("(?:[^"]|"")*"|[^,]*)', 1)),
        len(regexp_extract_all(',' || h.line, ',("(?:[^"]|"")*"|[^,]*)', 1))
    FROM color_test_csv c LEFT JOIN (SELECT file_name, line FROM color_test_csv WHERE line_no = 1) h USING (file_name)
    WHERE c.line_no > 1
    UNION ALL
    SELECT 'interaction_csv', c.file_name, c.line_no,
        len(regexp_extract_all(',' || c.line, ',("(?:[^"]|"")*"|[^,]*)', 1)),
        len(regexp_extract_all(',' || h.line, ',("(?:[^"]|"")*"|[^,]*)', 1))
    FROM interaction_csv c LEFT JOIN (SELECT file_name, line FROM interaction_csv WHERE line_no = 1) h USING (file_name)
    WHERE c.line_no > 1
)
SELECT table_name, file_name, line_no, CAST(field_count AS INTEGER) AS field_count,
    CAST(expected_count AS INTEGER) AS expected_count
FROM counted WHERE field_count <> expected_count
