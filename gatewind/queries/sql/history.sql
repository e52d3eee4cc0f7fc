-- Stored flights before the cutoff, with their finite delay and departure lateness in minutes.
SELECT * FROM {{flights_with_minutes}} WHERE departure_time_local < TIMESTAMP '2024-09-27'
