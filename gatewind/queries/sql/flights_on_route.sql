SELECT record_id, flight_number, departure_time_local, arrival_time_local, delay_s AS arrival_delay_duration
FROM {{recent}}
WHERE departure_airport = 'XQH' AND arrival_airport = 'XQN'
