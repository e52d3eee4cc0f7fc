SELECT record_id, flight_number, departure_airport, arrival_airport, scheduled_departure_local, inserted_at,
    if(flight_number || departure_airport || arrival_airport || scheduled_departure_local IS NULL,
       1, count(*) OVER flight) AS copies
FROM {{flights_with_minutes}}
WINDOW flight AS (PARTITION BY flight_number, departure_airport, arrival_airport, scheduled_departure_local)
QUALIFY copies = 1 OR row_number() OVER (flight ORDER BY inserted_at DESC, record_id DESC) = 1
