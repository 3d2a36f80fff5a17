SELECT choice_correct_text AS choice_correct, extracted_food_text AS extracted_food, CAST(count(*) AS BIGINT) AS lines
FROM {{_water_tube_rows}}
WHERE choice_correct_text IS NOT NULL AND extracted_food_text IS NOT NULL
GROUP BY ALL
