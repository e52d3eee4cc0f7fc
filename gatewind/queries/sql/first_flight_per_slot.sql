SELECT departure_airport, arrival_airport, departure_time_local, record_id, flight_number, arrival_time_local,
    count(*) OVER slot AS flights
FROM {{recent}}
WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
WINDOW slot AS (PARTITION BY departure_airport, arrival_airport, departure_time_local)
QUALIFY record_id = min(record_id) OVER slot
