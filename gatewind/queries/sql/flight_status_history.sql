WITH changes AS (
    SELECT *, row_number() OVER polls AS poll_no,
        poll_no = 1 OR actual_departure_local IS DISTINCT FROM lag(actual_departure_local) OVER polls
            OR actual_arrival_local IS DISTINCT FROM lag(actual_arrival_local) OVER polls AS changed
    FROM {{flight_reports}}
    WINDOW polls AS (PARTITION BY flight_number, departure_airport, arrival_airport, scheduled_departure_local
                     ORDER BY fetched_at, payload_id, flight_index)
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY flight_number, departure_airport, arrival_airport,
                                      scheduled_departure_local ORDER BY poll_no)::INT AS version_no
    FROM changes
), versions AS (
    SELECT flight_number, departure_airport, arrival_airport, scheduled_departure_local, version_no,
        actual_departure_local, actual_arrival_local, min(fetched_at) AS valid_from, count(*) AS reports
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (valid_from, reports),
    CASE WHEN actual_arrival_local IS NOT NULL THEN 'landed'
         WHEN actual_departure_local IS NOT NULL THEN 'departed' ELSE 'scheduled' END AS state,
    valid_from,
    lead(valid_from) OVER (PARTITION BY flight_number, departure_airport, arrival_airport, scheduled_departure_local
                           ORDER BY version_no) AS valid_to,
    reports
FROM versions
