-- Every distinct test prediction beside its flight's delay, in seconds, with the error in minutes.
SELECT run_id, record_id, departure_airport, arrival_airport,
    if(isfinite(raw_prediction), greatest(raw_prediction, 0), NULL) AS predicted_s, delay_s AS actual_s,
    (predicted_s - actual_s) / 60 AS error_min
FROM (SELECT DISTINCT * FROM holdout_predictions) LEFT JOIN {{flights_with_minutes}} USING (record_id)
