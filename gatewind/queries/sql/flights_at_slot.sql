SELECT record_id, flight_number, arrival_time_local::DATE AS arrival_date,
    strftime(arrival_time_local, '%H:%M:%S') AS arrival_time
FROM stored_flights
WHERE departure_airport = 'XQH' AND arrival_airport = 'XQN' AND departure_time_local = TIMESTAMP '2024-09-27'
