-- Rolling mean over each bird's last ten lines in file order.
WITH r AS (
    SELECT bird, file_name, line_no,
        CASE WHEN regexp_full_match(trim(correct_text), '[+-]?\d+') THEN try_cast(trim(correct_text) AS INTEGER) END AS correct
    FROM {{_color_test_rows}}
)
SELECT bird, file_name, line_no,
    CAST(row_number() OVER (PARTITION BY bird ORDER BY file_name, line_no) - 1 AS BIGINT) AS seq,
    correct,
    avg(correct) OVER w AS rolling_success,
    avg(correct) OVER w >= 0.5 AS at_or_above_chance
FROM r
WINDOW w AS (PARTITION BY bird ORDER BY file_name, line_no ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
