SELECT CAST(row_number() OVER (ORDER BY checklists DESC, count) AS INTEGER) AS rank, count, checklists
FROM (SELECT count, CAST(count(*) AS BIGINT) AS checklists FROM {{silver_checklists}} GROUP BY count)
ORDER BY checklists DESC, count LIMIT 5
