SELECT flight_number, departure_airport, arrival_airport, scheduled_departure_local, payload_id, flight_index,
    departure_time_local, arrival_delay_duration,
    at_departure.weather_time AS departure_weather_time, at_arrival.weather_time AS arrival_weather_time
FROM {{enriched_reports}} r
ANTI JOIN {{flights_with_minutes}} s
    USING (flight_number, departure_airport, arrival_airport, scheduled_departure_local)
QUALIFY row_number() OVER (PARTITION BY flight_number, departure_airport, arrival_airport, scheduled_departure_local
                           ORDER BY fetched_at DESC, payload_id DESC, flight_index DESC) = 1
