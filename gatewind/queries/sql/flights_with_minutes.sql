-- Stored flights with their finite delays and their scheduled departure.
SELECT *,
    if(isfinite(arrival_delay_duration), arrival_delay_duration, NULL) AS delay_s,
    delay_s / 60 AS delay_min,
    if(isfinite(departure_delay_duration), -departure_delay_duration, NULL) AS lateness_s,
    lateness_s / 60 AS lateness_min,
    departure_time_local - to_microseconds((lateness_s * 1e6)::BIGINT) AS scheduled_departure_local
FROM stored_flights
