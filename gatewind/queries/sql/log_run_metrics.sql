SELECT run_id, model_type, model_version, count(error_min) AS pairs,
    avg(error_min * error_min) AS mean_squared_error, avg(abs(error_min)) AS mean_absolute_error,
    if(count(DISTINCT actual_s) > 1, 1 - mean_squared_error / var_pop(actual_s / 60), NULL) AS r2_score
FROM model_runs LEFT JOIN (FROM {{prediction_comparisons}} WHERE error_min IS NOT NULL) USING (run_id)
GROUP BY run_id, model_type, model_version
