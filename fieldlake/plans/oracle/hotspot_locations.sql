SELECT CAST(row_number() OVER (ORDER BY checklists DESC, location_id) AS INTEGER) AS rank,
    location_id, checklists, individuals
FROM (
    SELECT location_id, CAST(count(*) AS BIGINT) AS checklists, CAST(sum(count) AS BIGINT) AS individuals
    FROM {{silver_checklists}} WHERE location_id IS NOT NULL GROUP BY location_id
)
ORDER BY checklists DESC, location_id LIMIT 10
