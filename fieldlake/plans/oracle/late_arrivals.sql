WITH firsts AS (
    SELECT sub_id, min(_loaded_at) AS first_loaded_at FROM checklist_bronze GROUP BY sub_id
), days AS (
    SELECT b.sub_id, f.first_loaded_at,
        min(CASE WHEN regexp_full_match(substr(b.obs_dt, 1, 10), '\d{4}-\d{2}-\d{2}')
                 THEN try_strptime(substr(b.obs_dt, 1, 10), '%Y-%m-%d')::DATE END) AS observed_on
    FROM checklist_bronze b JOIN firsts f ON b.sub_id = f.sub_id AND b._loaded_at = f.first_loaded_at
    GROUP BY b.sub_id, f.first_loaded_at
)
SELECT sub_id, observed_on, first_loaded_at,
    CAST(date_diff('day', observed_on, CAST(timezone('UTC', first_loaded_at) AS DATE)) AS INTEGER) AS days_late
FROM days
WHERE observed_on IS NOT NULL
  AND date_diff('day', observed_on, CAST(timezone('UTC', first_loaded_at) AS DATE)) > 30
