SELECT record_id, kept.flight_number, kept.departure_airport, kept.arrival_airport, scheduled_departure_local,
    departure_time_utc, departure_time_local::DATE AS departure_date
FROM {{compact_flight_store}} AS kept
JOIN stored_flights USING (record_id)
WHERE (departure_time_utc <= TIMESTAMPTZ '2024-09-19 23:00:00+00') IS NOT TRUE
