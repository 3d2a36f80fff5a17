SELECT year, month, CAST(count(*) AS BIGINT) AS checklists FROM {{silver_checklists}} GROUP BY year, month
