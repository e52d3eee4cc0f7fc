SELECT record_id, flight_number, arrival_airport, departure_time_local, arrival_time_local,
    arrival_delay_duration / 60 AS delay_min, COLUMNS('_(c|humidity|mm|kph|km|condition)$')
FROM {{flatten_flights}}
WHERE period = 'history' AND departure_airport = 'XQH'
