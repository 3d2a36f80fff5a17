SELECT count, CAST(count(*) AS BIGINT) AS sightings FROM {{silver_checklists}}
WHERE count IS NOT NULL GROUP BY count ORDER BY count LIMIT 10
