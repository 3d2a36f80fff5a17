-- Per-trial rates (half up, 4 places, as integer ten-thousandths) and their
-- running mean in (trial, experiment) order, nulls first.
WITH trials AS (
    SELECT bird, 'water_tube' AS experiment_type, experiment, trial, choice_correct AS outcome
    FROM {{silver_water_tube}}
    UNION ALL
    SELECT bird, 'color_test', experiment, trial, is_correct FROM {{silver_color_test}}
), per AS (
    SELECT bird, experiment_type, experiment, trial, CAST(count(*) AS BIGINT) AS total_choices,
        CAST(count(*) FILTER (WHERE outcome) AS BIGINT) AS correct_choices
    FROM trials GROUP BY ALL
), units AS (
    SELECT *, floor((correct_choices * 20000 + total_choices) / (2 * total_choices)) AS u FROM per
), run AS (
    SELECT *,
        sum(u) OVER w AS su, count(*) OVER w AS n
    FROM units
    WINDOW w AS (PARTITION BY bird, experiment_type ORDER BY trial NULLS FIRST, experiment NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT bird, experiment_type, experiment, trial, total_choices, correct_choices,
    u / 10000.0 AS success_rate,
    least(floor((2 * su + n) / (2 * n)), 10000) / 10000.0 AS cumulative_success_rate
FROM run
