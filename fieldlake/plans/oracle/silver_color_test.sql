SELECT DISTINCT bird, experiment, batch, date, trial, color_on_left, is_correct FROM {{_color_test_rows}}
