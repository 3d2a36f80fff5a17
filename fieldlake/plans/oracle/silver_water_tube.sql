SELECT DISTINCT experiment, date, batch, bird, trial, choice_number, choice_correct, choice,
    extracted_food, water_level, tube_on_left
FROM {{_water_tube_rows}}
