-- Every report with the weather rows nearest to its ends, found by ranking all hours of the airport-day.
WITH reports AS MATERIALIZED {{flight_reports}}, hours AS MATERIALIZED {{weather_hours}}
SELECT r.*,
    (SELECT h FROM hours h WHERE h.airport = r.departure_airport AND h.requested_day = r.departure_time_local::DATE
     ORDER BY abs(epoch(h.weather_time) - epoch(r.departure_time_local)), h.weather_time LIMIT 1) AS at_departure,
    (SELECT h FROM hours h WHERE h.airport = r.arrival_airport AND h.requested_day = r.departure_time_local::DATE
     ORDER BY abs(epoch(h.weather_time) - epoch(r.arrival_time_local)), h.weather_time LIMIT 1) AS at_arrival,
    (SELECT h FROM hours h WHERE h.airport = r.arrival_airport AND h.requested_day = r.arrival_time_local::DATE
     ORDER BY abs(epoch(h.weather_time) - epoch(r.arrival_time_local)), h.weather_time LIMIT 1) AS on_arrival_day
FROM reports r
