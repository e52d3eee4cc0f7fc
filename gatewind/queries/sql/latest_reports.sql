-- The most recently fetched report of each flight, with the number of its reports.
SELECT *, count(*) OVER flight AS reports
FROM {{flight_reports}}
WINDOW flight AS (PARTITION BY flight_number, departure_airport, arrival_airport, scheduled_departure_local)
QUALIFY row_number() OVER (flight ORDER BY fetched_at DESC, payload_id DESC, flight_index DESC) = 1
