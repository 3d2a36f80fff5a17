-- Every water-tube line split into its CSV fields (quotes removed, empty = NULL).
SELECT file_name, line_no,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
FROM water_tube_csv
