SELECT record_id, if(is_history, 'history', 'recent') AS period, flight_number, departure_airport, arrival_airport,
    departure_time_local, arrival_time_local, delay_s AS arrival_delay_duration,
    COLUMNS('^departure.*_(c|humidity|mm|kph|km)$'), departure_condition,
    COLUMNS('^arrival.*_(c|humidity|mm|kph|km)$'), arrival_condition
FROM {{flight_features}}
WHERE departure_time_local IS NOT NULL
