SELECT bird FROM {{bird_roster}} GROUP BY bird HAVING count(DISTINCT table_name) = 3
