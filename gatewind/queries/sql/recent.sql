-- Stored flights from the cutoff on.
SELECT * FROM {{flights_with_minutes}} WHERE departure_time_local >= TIMESTAMP '2024-09-27'
