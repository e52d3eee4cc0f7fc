SELECT run_id, floor(predicted_s / 3600) * 60 AS band_start_min, count(*) AS pairs,
    avg(predicted_s / 60) AS mean_predicted_min, avg(actual_s / 60) AS mean_actual_min, avg(abs(error_min)) AS mae_min
FROM {{prediction_comparisons}}
WHERE error_min IS NOT NULL
GROUP BY ALL
