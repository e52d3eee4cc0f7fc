-- Every report without an actual arrival, with the weather hours known when it was fetched, and its flight's outcome.
WITH reports AS MATERIALIZED {{flight_reports}}, hours AS MATERIALIZED {{listed_hours}}, known AS (
    SELECT r.*,
        (SELECT h FROM hours h
         WHERE h.airport = r.departure_airport AND h.requested_day = r.departure_time_local::DATE
            AND h.fetched_at <= r.fetched_at
         ORDER BY h.fetched_at DESC, h.payload_id DESC,
            abs(epoch(h.weather_time) - epoch(r.departure_time_local)), h.weather_time LIMIT 1) AS origin,
        (SELECT h FROM hours h
         WHERE h.airport = r.arrival_airport AND h.requested_day = r.departure_time_local::DATE
            AND h.fetched_at <= r.fetched_at
         ORDER BY h.fetched_at DESC, h.payload_id DESC,
            abs(epoch(h.weather_time) - epoch(r.arrival_time_local)), h.weather_time LIMIT 1) AS destination,
        (SELECT o.arrival_delay_duration FROM reports o
         WHERE o.actual_arrival_local IS NOT NULL AND o.flight_number = r.flight_number
            AND o.departure_airport = r.departure_airport AND o.arrival_airport = r.arrival_airport
            AND o.scheduled_departure_local = r.scheduled_departure_local
         ORDER BY o.fetched_at DESC, o.payload_id DESC, o.flight_index DESC LIMIT 1) AS actual_s
    FROM reports r
    WHERE r.actual_arrival_local IS NULL
)
SELECT payload_id, flight_index, fetched_at AS known_at, flight_number, departure_airport, arrival_airport,
    departure_time_local, arrival_time_local,
    origin.payload_id AS departure_weather_payload_id, origin.weather_time AS departure_weather_time,
    destination.payload_id AS arrival_weather_payload_id, destination.weather_time AS arrival_weather_time,
    list_bool_and([(h.temp_c + h.humidity + h.precip_mm + h.wind_kph + h.vis_km + h.gust_kph) IS NOT NULL
        FOR h IN [origin, destination]]) AS scorable,
    actual_s
FROM known
