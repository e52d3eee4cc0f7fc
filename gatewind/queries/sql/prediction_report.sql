-- Minutes pass through their shortest decimal spelling, so that 2.675 counts as a half.
SELECT run_id, record_id,
    predicted_s, round_even(((predicted_s / 60)::VARCHAR::DECIMAL(35, 20) * 100)::DOUBLE, 0) / 100 AS predicted_min,
    printf('%02d:%02d', floor(predicted_s / 3600)::BIGINT,
           (floor(predicted_s / 60) - 60 * floor(predicted_s / 3600))::BIGINT) AS predicted_hhmm,
    actual_s, round_even(((actual_s / 60)::VARCHAR::DECIMAL(35, 20) * 100)::DOUBLE, 0) / 100 AS actual_min,
    printf('%02d:%02d', floor(actual_s / 3600)::BIGINT,
           (floor(actual_s / 60) - 60 * floor(actual_s / 3600))::BIGINT) AS actual_hhmm,
    ['under', 'equal', 'over'][sign(predicted_s - actual_s) + 2] AS verdict
FROM {{prediction_comparisons}}
