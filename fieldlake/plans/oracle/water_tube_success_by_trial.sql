SELECT bird, trial,
    CAST(count(*) FILTER (WHERE choice_correct_text IN ('Yes', 'No')) AS BIGINT) AS known_choices,
    CAST(count(*) FILTER (WHERE choice_correct_text = 'Yes') AS BIGINT) AS successes,
    CASE WHEN count(*) FILTER (WHERE choice_correct_text IN ('Yes', 'No')) > 0 THEN
        count(*) FILTER (WHERE choice_correct_text = 'Yes') * 1.0
        / count(*) FILTER (WHERE choice_correct_text IN ('Yes', 'No')) END AS success_rate
FROM {{_water_tube_rows}} GROUP BY bird, trial
