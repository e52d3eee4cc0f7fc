WITH gaps AS (
    SELECT record_id, 'departure' AS side, departure_airport AS code,
        departure_time_local, departure_time_local AS sought
    FROM stored_flights WHERE departure_weather.time_local IS NULL
    UNION ALL
    SELECT record_id, 'arrival', arrival_airport, departure_time_local, arrival_time_local
    FROM stored_flights WHERE arrival_weather.time_local IS NULL
)
SELECT record_id, side, weather_time IS NOT NULL AS repaired, h.* EXCLUDE (airport, requested_day, payload_id)
FROM gaps LEFT JOIN {{weather_hours}} h
    ON airport = code AND requested_day = departure_time_local::DATE AND sought IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id, side
                           ORDER BY abs(epoch_us(weather_time) - epoch_us(sought)), weather_time) = 1
