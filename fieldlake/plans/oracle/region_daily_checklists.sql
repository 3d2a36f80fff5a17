SELECT state, event_date, CAST(count(*) AS BIGINT) AS checklists, CAST(sum(count) AS BIGINT) AS individuals,
    max(count) AS max_flock
FROM {{silver_checklists}} GROUP BY state, event_date
