SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY record_id)::INT AS place, record_id, actual_min,
    predicted_min
FROM {{prediction_report}}
WHERE verdict IS NOT NULL
QUALIFY place <= 5
