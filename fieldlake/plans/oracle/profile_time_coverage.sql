-- Mixed formats read exactly; anything else is unreadable.
WITH t AS (
    SELECT 'occurrence_bronze' AS table_name, event_date AS v FROM occurrence_bronze
    UNION ALL SELECT 'checklist_bronze', obs_dt FROM checklist_bronze
), p AS (
    SELECT table_name,
        CASE
            WHEN regexp_full_match(v, '\d{4}') THEN try_strptime(v, '%Y')
            WHEN regexp_full_match(v, '\d{4}-\d{2}') THEN try_strptime(v, '%Y-%m')
            WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}') THEN try_strptime(v, '%Y-%m-%d')
            WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(v, '%Y-%m-%d %H:%M')
            WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(v, '%Y-%m-%dT%H:%M:%S')
        END AS ts
    FROM t
)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows, min(ts) AS earliest, max(ts) AS latest,
    CAST(count(*) - count(ts) AS BIGINT) AS missing
FROM p GROUP BY table_name
