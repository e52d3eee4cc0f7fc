SELECT 'departure_airport' AS chart, departure_airport AS group_key, airport_name AS label, flights, mean_delay_min
FROM {{delay_by_departure_airport}}
UNION ALL
SELECT 'arrival_airport', * FROM {{delay_by_arrival_airport}}
UNION ALL
SELECT side || '_condition', condition_text, condition_text, flights, mean_delay_min FROM {{delay_by_condition}}
