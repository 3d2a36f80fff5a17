SELECT bird, experiment_type, experiment, trial, cumulative_success_rate
FROM {{subject_learning_curves}}
WHERE cumulative_success_rate < 0 OR cumulative_success_rate > 1
