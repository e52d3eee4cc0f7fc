WITH candidates AS (
    SELECT 'store' AS origin, record_id AS origin_id, 0 AS flight_index, flight_number, departure_airport,
        arrival_airport, departure_time_local, arrival_time_local, arrival_delay_duration,
        departure_weather.condition_text AS departure_condition_text, scheduled_departure_local, inserted_at AS known_at
    FROM {{flights_with_minutes}}
    UNION ALL
    SELECT 'feed', payload_id, flight_index, flight_number, departure_airport, arrival_airport, departure_time_local,
        arrival_time_local, arrival_delay_duration, at_departure.condition_text, scheduled_departure_local, fetched_at
    FROM {{enriched_reports}}
)
SELECT * EXCLUDE (scheduled_departure_local, known_at)
FROM candidates
WINDOW flight AS (PARTITION BY flight_number, departure_airport, arrival_airport, scheduled_departure_local)
QUALIFY NOT bool_or(origin = 'feed') OVER flight
    OR row_number() OVER (flight ORDER BY known_at DESC, origin = 'feed' DESC, origin_id DESC, flight_index DESC) = 1
