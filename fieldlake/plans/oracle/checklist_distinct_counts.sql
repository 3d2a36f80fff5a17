SELECT state, CAST(count(DISTINCT checklist_id) AS BIGINT) AS checklists,
    CAST(count(DISTINCT location_id) AS BIGINT) AS locations, CAST(sum(count) AS BIGINT) AS individuals
FROM {{silver_checklists}} GROUP BY state
