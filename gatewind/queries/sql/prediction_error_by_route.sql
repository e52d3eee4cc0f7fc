SELECT run_id, departure_airport, arrival_airport, count(*) AS pairs,
    count(*) FILTER (error_min > 0) AS over_count, count(*) FILTER (error_min < 0) AS under_count,
    avg(predicted_s / 60) AS mean_predicted_min, avg(actual_s / 60) AS mean_actual_min,
    avg(abs(error_min)) AS mae_min, max(abs(error_min)) AS worst_min
FROM {{prediction_comparisons}}
WHERE error_min IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
GROUP BY ALL
