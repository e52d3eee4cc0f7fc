SELECT * EXCLUDE (actual_departure_local, actual_arrival_local, scheduled_arrival_local, airport, requested_at,
    fetched_at)
FROM {{flight_reports}}
