SELECT bird, experiment_type, CAST(count(*) AS BIGINT) AS curve_rows, max(trial) AS last_trial,
    arg_max(cumulative_success_rate, (trial IS NOT NULL, trial, experiment IS NOT NULL, experiment)) AS final_rate
FROM {{subject_learning_curves}} GROUP BY bird, experiment_type
