WITH trials AS (
    SELECT bird, 'water_tube' AS experiment_type, date, choice_correct AS success FROM {{silver_water_tube}}
    UNION ALL
    SELECT bird, 'color_test', date, is_correct FROM {{silver_color_test}}
    UNION ALL
    SELECT bird, 'interaction', date, NULL FROM {{silver_interaction}}
), days AS (
    SELECT bird, experiment_type, date, count(*) AS attempts,
        CASE WHEN experiment_type <> 'interaction' THEN count(*) FILTER (WHERE success) END AS successes
    FROM trials WHERE bird IS NOT NULL AND date IS NOT NULL GROUP BY bird, experiment_type, date
)
SELECT bird, experiment_type, date, attempts, successes, successes / attempts AS success_rate,
    date - (SELECT max(b.date) FROM days b WHERE b.bird = a.bird AND b.date < a.date) AS days_since_previous
FROM days a
