SELECT min(table_name) AS table_name, bird FROM {{bird_roster}} GROUP BY bird HAVING count(*) = 1
