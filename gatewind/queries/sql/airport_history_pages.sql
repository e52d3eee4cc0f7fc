SELECT airport_name, record_id, flight_number, departure_airport, arrival_airport,
    departure_time_local, arrival_time_local,
    arrival_delay_duration / 60 AS delay_min, COLUMNS('_(c|humidity|mm|kph|km|condition)$')
FROM {{flatten_flights}} flights
JOIN {{resolve_airport_codes}} names ON names.period = flights.period AND iata = departure_airport
WHERE flights.period = 'history'
