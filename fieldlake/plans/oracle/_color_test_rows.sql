-- Typed colour-trial record lines matched to their file's header, repeats kept.
WITH lines AS (
    SELECT file_name, line_no,
        list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                             THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM color_test_csv
), heads AS (
    SELECT file_name, list_transform(f, lambda x: trim(replace(replace(lower(x), ' ', '_'), '?', ''))) AS names
    FROM lines WHERE line_no = 1
), rec AS (
    SELECT l.file_name, l.line_no, l.f, h.names FROM lines l LEFT JOIN heads h USING (file_name)
    WHERE l.line_no > 1
), raw AS (
    SELECT file_name, line_no,
        f[list_position(names, 'bird')] AS bird, f[list_position(names, 'experiment')] AS experiment,
        f[list_position(names, 'batch')] AS batch, f[list_position(names, 'date')] AS d,
        f[list_position(names, 'trial')] AS trial, f[list_position(names, 'coloronleft')] AS color_on_left,
        f[list_position(names, 'correct')] AS correct
    FROM rec
)
SELECT file_name, line_no, bird, experiment,
    CASE WHEN regexp_full_match(trim(batch), '[+-]?\d+') THEN try_cast(trim(batch) AS INTEGER) END AS batch,
    CASE WHEN regexp_full_match(d, '\d{1,2}-[A-Za-z]{3}-\d{2}')
              AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                split_part(d, '-', 2)) IS NOT NULL
         THEN try_strptime(split_part(d, '-', 1) || '-' ||
                  list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                split_part(d, '-', 2)) || '-' ||
                  (2000 + CAST(split_part(d, '-', 3) AS INTEGER)), '%d-%m-%Y')::DATE END AS date,
    CASE WHEN regexp_full_match(trim(trial), '[+-]?\d+') THEN try_cast(trim(trial) AS INTEGER) END AS trial,
    color_on_left,
    CASE WHEN try_cast(correct AS DOUBLE) IS NOT NULL AND NOT isnan(try_cast(correct AS DOUBLE))
         THEN try_cast(correct AS DOUBLE) <> 0 END AS is_correct,
    correct AS correct_text
FROM raw
