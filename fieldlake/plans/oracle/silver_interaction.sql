SELECT DISTINCT bird, interaction, trial, date, option_on_left, approached_first, put_more_food_on
FROM {{_interaction_rows}}
