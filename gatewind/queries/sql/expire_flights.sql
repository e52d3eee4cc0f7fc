SELECT record_id, flight_number, departure_airport, departure_time_utc
FROM stored_flights
WHERE (departure_time_utc <= TIMESTAMPTZ '2024-09-26 22:00:00+00') IS NOT TRUE
